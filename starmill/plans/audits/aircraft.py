"""Audits of the two aircraft sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from starmill.operators.joins import balanced_join
from starmill.plans.staging.aircraft import get_latest_entries, validate_entries
from starmill.sources.scratch import materialize

COMPARED_ATTRIBUTES = ["manufacturer", "model"]


def source_conflicts(registry: DataFrame, database: DataFrame) -> DataFrame:
    """Return the distinct attribute conflicts between the two staged sources for each aircraft.

    Both sides are deduplicated before the join to avoid fan-out from duplicate rows.
    """
    registry_attrs = registry.select("tail_number", *COMPARED_ATTRIBUTES).distinct()
    db_attrs = database.selectExpr(
        "tail_number", *[f"{name} AS db_{name}" for name in COMPARED_ATTRIBUTES]
    )
    stack_args = ", ".join(
        f"'{name}', {name}, db_{name}" for name in COMPARED_ATTRIBUTES
    )
    unpivot_expr = f"stack({len(COMPARED_ATTRIBUTES)}, {stack_args}) AS (attribute, registry_value, db_value)"
    joined = balanced_join(registry_attrs, db_attrs.distinct(), "tail_number", "inner")
    return (
        joined.selectExpr("tail_number", unpivot_expr)
        .filter("registry_value != db_value")
        .distinct()
    )


def entry_outcomes(raw: DataFrame) -> DataFrame:
    """Label each raw aircraft database row with its `outcome`: 'kept', 'superseded' or a rejection reason.

    Rows get a unique ID so that only one of several identical rows is kept. The latest entries are
    joined back on that ID, which avoids skew even if one tail number has most of the rows.
    """
    entries = materialize(
        validate_entries(raw).withColumn("row_no", monotonically_increasing_id())
    )
    latest = get_latest_entries(entries.filter("rejection IS NULL")).selectExpr(
        "row_no", "'kept' AS verdict"
    )
    joined = entries.join(materialize(latest), "row_no", "left")
    return joined.selectExpr(
        *raw.columns, "coalesce(rejection, verdict, 'superseded') AS outcome"
    )
