"""Hashed surrogate keys and the unknown member for dimension tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from starmill.functions import built_once
from starmill.functions.keys import guid
from starmill.functions.labels import UNKNOWN
from starmill.sources.literals import create_literal_df

UNKNOWN_CODE = "UNKNOWN"


@built_once
def unknown_key() -> Column:
    """Return the surrogate key of the unknown member, which is the same in every dimension."""
    return guid(lit(UNKNOWN_CODE))


def build_keyed_dimension(
    members: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Append the unknown member and add the hash of `natural_key` as the first column, `surrogate_key`.

    Facts reference the unknown member when their natural key has no match. Its string attributes are
    'Unknown' and its other attributes are null.
    """
    unknown_row = [
        UNKNOWN_CODE if name == natural_key else UNKNOWN if dtype == "string" else None
        for name, dtype in members.dtypes
    ]
    all_members = members.unionByName(
        create_literal_df(members.sparkSession, [unknown_row], members.schema)
    )
    return all_members.select(guid(natural_key).alias(surrogate_key), "*")
