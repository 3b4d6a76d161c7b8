"""Build, reuse, extend and evaluate the stored manufacturer name mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif, regexp_replace

from starmill.functions.numbers import safe_divide
from starmill.operators.joins import balanced_join
from starmill.plans.manufacturers.names import base_name
from starmill.plans.manufacturers.resolution import NameResolver
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Table, Warehouse

# The mapping is stored as CSV so that curators can read it. The empty string is a valid name,
# so a null label, which only curated entries have, is written as \N. A name that consists of
# backslashes and an N is escaped with an extra backslash to distinguish it from the null marker.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_COLUMNS = ("mfr_raw", "mfr_clean")


def open_mapping(warehouse: Warehouse) -> Table:
    """Return a handle to the mapping table, which may not exist yet. An interrupted write does not create it."""
    return warehouse.table("seed.mfr_mapping", file_format="csv", **CSV_OPTIONS)


def read_mapping(table: Table) -> DataFrame:
    """Read mfr_raw and mfr_clean, unescaping names that resemble the null marker."""
    return table.read().select(
        [
            regexp_replace(column, r"\A\\(\\+N)\z", "$1").alias(column)
            for column in _COLUMNS
        ]
    )


def store_mapping(table: Table, mapping: DataFrame) -> None:
    """Overwrite the stored mapping."""
    escaped = [
        regexp_replace(column, r"\A\\+N\z", r"\\$0").alias(column.upper())
        for column in _COLUMNS
    ]
    table.replace(mapping.select(escaped))


def ensure_mapping(
    table: Table, names: DataFrame, refresh: bool = False, approximate: bool = False
) -> str:
    """Resolve the names and store their mapping if none exists or `refresh` is set.

    Returns 'built' or 'reused'. Reuse keeps manufacturers stable across loads, but leaves
    new spellings unmapped. For `approximate`, see `NameResolver`.
    """
    if table.exists and not refresh:
        return "reused"
    store_mapping(table, NameResolver(names, approximate).mapping())
    return "built"


def extend_mapping(existing: DataFrame, names: DataFrame) -> DataFrame:
    """Return mfr_raw, mfr_clean and method for the existing entries, unchanged, and for each new name.

    A new name takes the smallest label of the existing names with the same base name ('alias'). The
    rest are resolved among themselves ('resolved').
    """
    labels = (
        existing.filter("mfr_clean IS NOT NULL")
        .groupBy(nullif(base_name(), lit("")).alias("base_name"))
        .agg(F.min("mfr_clean").alias("mfr_clean"))
    )
    new_names = (
        names.select("mfr_raw")
        .join(existing, "mfr_raw", "anti")
        .withColumn("base_name", base_name())
    )
    new_names = materialize(
        balanced_join(new_names, materialize(labels), "base_name", "left").drop(
            "base_name"
        )
    )
    resolved = NameResolver(new_names.filter("mfr_clean IS NULL")).mapping()
    return (
        existing.selectExpr("mfr_raw", "mfr_clean", "'stored' AS method")
        .union(
            new_names.filter("mfr_clean IS NOT NULL").selectExpr(
                "mfr_raw", "mfr_clean", "'alias'"
            )
        )
        .union(resolved.selectExpr("mfr_raw", "mfr_clean", "'resolved'"))
    )


def find_mapping_gaps(mapping: DataFrame, name_counts: DataFrame) -> DataFrame:
    """Return mfr_raw, gap and source_rows for names that are 'unlisted', have 'no_label' or are 'unused'."""
    gap = """CASE WHEN source_rows IS NULL THEN 'unused'
                  WHEN listed IS NULL THEN 'unlisted'
                  WHEN mfr_clean IS NULL THEN 'no_label' END AS gap"""
    source_counts = name_counts.selectExpr(
        "mfr_raw", "registry_rows + db_rows AS source_rows"
    )
    joined = source_counts.join(
        mapping.selectExpr("*", "true AS listed"), "mfr_raw", "full"
    )
    return joined.selectExpr(
        "mfr_raw", gap, "coalesce(source_rows, 0) AS source_rows"
    ).filter("gap IS NOT NULL")


def compute_pairwise_agreement(mapping: DataFrame, curated: DataFrame) -> DataFrame:
    """Return one row with the pairwise precision and recall of `mapping`, using `curated` as ground truth.

    Pair counts are computed from group sizes, without generating the pairs.
    """
    joined = mapping.join(
        curated.selectExpr("mfr_raw", "mfr_clean AS label").dropna(), "mfr_raw"
    )
    groups = joined.groupingSets(
        [["mfr_clean"], ["label"], ["mfr_clean", "label"]], "mfr_clean", "label"
    ).agg(expr("count(*) AS size"), expr("count(*) * (count(*) - 1) div 2 AS pairs"))
    totals = groups.selectExpr(
        "sum(size) FILTER (WHERE label IS NULL) AS names",
        "sum(pairs) FILTER (WHERE label IS NULL) AS mapped_pairs",
        "sum(pairs) FILTER (WHERE mfr_clean IS NULL) AS labelled_pairs",
        "sum(pairs) FILTER (WHERE label IS NOT NULL AND mfr_clean IS NOT NULL) AS agreed_pairs",
    ).fillna(0)
    precision = safe_divide("agreed_pairs", "mapped_pairs")
    recall = safe_divide("agreed_pairs", "labelled_pairs")
    return totals.withColumns({"pair_precision": precision, "pair_recall": recall})
