"""Declarative data quality checks.

Every check type reduces to counting candidate violations by value. A whole suite therefore scans each
table once and shares one aggregation, which partially aggregates hot values before the shuffle.
Parent keys of foreign key checks go through the same aggregation, so no join is needed.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from starmill.operators.joins import look_up, mark_candidates, materialize_unless_small
from starmill.operators.rows import union_all
from starmill.operators.shares import SaltBuckets, num_tasks_for_rows
from starmill.sources.literals import sql_literal
from starmill.sources.scratch import materialize

WHOLE_ROW = "*"

# Size of the hash space per row. About one in this many values has a truncated hash collision.
HASHES_PER_ROW = 256

_CHECK_METADATA_SCHEMA = "table_name string, check_name string, column_name string, parent_table string, per_value boolean"


@dataclass(frozen=True)
class Check:
    """A data quality check whose SQL predicate `suspect` selects candidate violations.

    A candidate row still passes if its `column` value exists in the `parent` table and column, or occurs
    in at most `allowed_rows` rows. With `per_value`, each distinct value counts as one violation.
    """

    table: str
    name: str
    column: str
    suspect: str
    parent: tuple[str, str] | None = None
    allowed_rows: int = 0
    per_value: bool = False

    @property
    def has_values(self) -> bool:
        """Whether violations are grouped by their `column` value."""
        return self.per_value or not self.is_row_rule

    @property
    def is_row_rule(self) -> bool:
        """Whether the check can be evaluated on each row independently."""
        return self.parent is None and self.allowed_rows == 0


class ChecksFailed(RuntimeError):
    """Raised when a job's enforced checks find violations."""


def unique(table: str, column: str) -> Check:
    """Build a check that the column has no duplicate non-null values."""
    return Check(
        table,
        "unique",
        column,
        f"`{column}` IS NOT NULL",
        allowed_rows=1,
        per_value=True,
    )


def not_null(table: str, column: str) -> Check:
    """Build a check that the column has no nulls."""
    return Check(table, "not_null", column, f"`{column}` IS NULL")


def accepted_values(table: str, column: str, values: Collection[str | int]) -> Check:
    """Build a check that every non-null value is one of `values`."""
    values_sql = ", ".join(map(sql_literal, values))
    return Check(
        table,
        "accepted_values",
        column,
        f"`{column}` NOT IN ({values_sql})",
        per_value=True,
    )


def foreign_key_check(
    table: str, column: str, parent_table: str, parent_column: str
) -> Check:
    """Build a check that every non-null value exists in the parent column."""
    return Check(
        table,
        "relationships",
        column,
        f"`{column}` IS NOT NULL",
        parent=(parent_table, parent_column),
    )


def rule(table: str, name: str, violation_predicate: str) -> Check:
    """Build a check that no row matches the SQL predicate."""
    return Check(table, name, WHOLE_ROW, violation_predicate)


def find_violating_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check and violating value.

    Columns: table_name, check_name, column_name, parent_table, value (as a string), occurrences.
    """
    return (
        _count_violations(tables, checks)
        .select(_check_metadata(checks), "value", "occurrences")
        .drop("per_value")
    )


def count_candidate_violations(
    df: DataFrame, checks: Sequence[Check], partition_column: str
) -> DataFrame:
    """Count candidate violations per table partition, as `partition_column`, check_no, value, occurrences.

    The counts can be reused while their partition is unchanged, even if parent tables change. For a
    uniqueness check, all rows with the same value must be in the same partition.
    """
    candidates = df.selectExpr(
        partition_column,
        *(
            _candidate_value_sql(check_no, check)
            for check_no, check in enumerate(checks)
        ),
    )
    for check_no, check in enumerate(checks):
        if check.allowed_rows:
            candidates = _blank_rare_values(
                candidates, str(check_no), check.allowed_rows
            )
    unpivoted = candidates.unpivot(partition_column, None, "check_no", "value").filter(
        "value IS NOT NULL"
    )
    return (
        unpivoted.groupBy(unpivoted.columns)
        .agg(count("*").alias("occurrences"))
        .filter(_exceeds_allowed_rows_sql(checks))
    )


def run_checks(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    candidate_counts: DataFrame | None = None,
) -> DataFrame:
    """Run the checks and return one row for each, including those that pass.

    If `candidate_counts` is given for the checked table, only its parent tables are read.

    Columns: table_name, check_name, column_name, bad_rows, bad_values, violations, passed.
    """
    violations = _count_violations(tables, checks, candidate_counts)
    zero_counts = violations.sparkSession.range(0, len(checks), 1, 1).selectExpr(
        "int(id)", "NULL", "0"
    )
    totals = (
        violations.union(zero_counts)
        .groupBy("check_no")
        .agg(expr("sum(occurrences) AS bad_rows"), expr("count(value) AS bad_values"))
    )
    return totals.select(_check_metadata(checks), "bad_rows", "bad_values").selectExpr(
        "* EXCEPT (parent_table, per_value)",
        "if(per_value, bad_values, bad_rows) AS violations",
        "bad_rows = 0 AS passed",
    )


def format_failures(results: DataFrame) -> list[str]:
    """Return one message per failed check in the output of `run_checks`."""
    return [
        f"{row.check_name} on {row.table_name}.{row.column_name}: {row.violations}"
        for row in results.filter("NOT passed").collect()
    ]


def enforce_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> None:
    """Raise ChecksFailed unless all checks pass."""
    if failures := format_failures(run_checks(tables, checks)):
        raise ChecksFailed("; ".join(failures))


def flag_violations(
    tables: Mapping[str, DataFrame],
    table: str,
    checks_by_label: Mapping[str, Sequence[Check]],
    buckets: SaltBuckets | None = None,
) -> DataFrame:
    """Return all rows of `table` with a `faults` column of sorted, comma-separated violation labels.

    A row gets a label if it violates any of that label's checks. Rows are joined only with the
    violating values, and only for checks that found some, so a valid table is never shuffled.
    Neither is an invalid one that is already partitioned by `buckets`.
    """
    df = tables[table]
    lookup_fn = buckets.look_up if buckets else look_up
    columns = df.columns
    conditions = {
        check: check.suspect
        for checks in checks_by_label.values()
        for check in checks
        if check.is_row_rule
    }
    aggregate_checks = [
        check
        for checks in checks_by_label.values()
        for check in checks
        if not check.is_row_rule
    ]
    if aggregate_checks:
        violations = materialize(_count_violations(tables, aggregate_checks))
        for (check_no,) in violations.select("check_no").distinct().collect():
            check = aggregate_checks[check_no]
            value = col("value").try_cast(df.schema[check.column].dataType)
            violating_values = materialize_unless_small(
                violations.filter(f"check_no = {check_no}").select(value, lit(True))
            )
            conditions[check] = f"_offends_{check_no}"
            df = lookup_fn(
                df,
                check.column,
                violating_values,
                into=conditions[check],
                default=lit(False),
            )
    label_exprs = [
        when(
            expr(
                " OR ".join(f"({conditions.get(check, 'false')})" for check in checks)
            ),
            label,
        )
        for label, checks in sorted(checks_by_label.items())
    ]
    return df.select(*columns, concat_ws(",", *label_exprs).alias("faults"))


def _count_violations(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    candidate_counts: DataFrame | None = None,
) -> DataFrame:
    """Count violations as check_no, value, occurrences. The value is null for whole-row and not-null checks."""
    candidate_exprs = defaultdict(list)
    parent_key_exprs = defaultdict(list)
    for check_no, check in enumerate(checks):
        if candidate_counts is None:
            candidate_exprs[check.table].append(_candidate_value_sql(check_no, check))
        if check.parent:
            table, column = check.parent
            parent_key_exprs[table].append(f"string(`{column}`) AS `{check_no}`")
    # Parent keys are marked by zero occurrences.
    unpivoted_dfs = [
        tables[name]
        .selectExpr(*exprs, f"{weight}L AS occurrences")
        .unpivot("occurrences", None, "check_no", "value")
        for weight, exprs_by_table in ((1, candidate_exprs), (0, parent_key_exprs))
        for name, exprs in exprs_by_table.items()
    ]
    if candidate_counts is not None:
        unpivoted_dfs.append(
            candidate_counts.select("occurrences", "check_no", "value")
        )
    counts = (
        union_all(unpivoted_dfs)
        .filter("value IS NOT NULL")
        .groupBy("check_no", "value")
        .agg(
            expr("sum(occurrences) AS occurrences"),
            expr("min(occurrences) = 0 AS has_parent"),
        )
    )
    has_values = _select_by_check_sql(str(check.has_values) for check in checks)
    return counts.filter(
        f"NOT has_parent AND {_exceeds_allowed_rows_sql(checks)}"
    ).selectExpr(
        "int(check_no) AS check_no",
        f"if({has_values}, value, NULL) AS value",
        "occurrences",
    )


def _blank_rare_values(cells: DataFrame, name: str, allowed_rows: int) -> DataFrame:
    """Null out nearly all values that occur at most `allowed_rows` times, always keeping more frequent ones.

    A value is at most as frequent as its hash, so only truncated hashes need to be shuffled. Nearly all
    of them are distinct, so they are aggregated after the shuffle, with a task count based on the row count.
    """
    row_count = cells.count()
    truncated_hash = pmod(xxhash64(name), max(row_count, 1) * HASHES_PER_ROW)
    hashes = (
        cells.filter(isnotnull(name))
        .select(truncated_hash.alias("hash"))
        .repartition(num_tasks_for_rows(row_count), "hash")
    )
    frequent_hashes = (
        hashes.groupBy("hash")
        .count()
        .filter(col("count") > allowed_rows)
        .select("hash")
    )
    flagged = mark_candidates(cells, truncated_hash, frequent_hashes, "_frequent")
    return flagged.withColumn(name, when(col("_frequent"), col(name))).drop("_frequent")


def _candidate_value_sql(number: int, check: Check) -> str:
    value_sql = f"string(`{check.column}`)" if check.has_values else "''"
    return f"if({check.suspect}, {value_sql}, NULL) AS `{number}`"


def _exceeds_allowed_rows_sql(checks: Sequence[Check]) -> str:
    return f"occurrences > {_select_by_check_sql(str(check.allowed_rows) for check in checks)}"


def _check_metadata(checks: Sequence[Check]) -> Column:
    """Return the `_CHECK_METADATA_SCHEMA` columns for the check at index `check_no`."""
    metadata_structs = []
    for check in checks:
        parent_table, _ = check.parent or (None, None)
        values = map(
            sql_literal,
            (check.table, check.name, check.column, parent_table, check.per_value),
        )
        metadata_structs.append(
            f"CAST(struct({', '.join(values)}) AS struct<{_CHECK_METADATA_SCHEMA}>)"
        )
    return expr(f"inline(array({_select_by_check_sql(metadata_structs)}))")


def _select_by_check_sql(expressions: Iterable[str]) -> str:
    """Build SQL that selects the expression at index `check_no`, given one expression per check."""
    return f"array({', '.join(expressions)})[int(check_no)]"
