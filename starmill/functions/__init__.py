"""Column functions. Each takes columns or column names and returns a column."""

from collections.abc import Callable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str
Columns = TypeVar("Columns")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def built_once(build: Callable[..., Columns]) -> Callable[..., Columns]:
    """Memoize a column expression builder per SparkContext when all its arguments are column names.

    Each Column operation makes several JVM calls, so large expressions are slow to build.
    """
    cached_build = cache(lambda spark_context, *names: build(*names))

    @wraps(build)
    def wrapper(*args: ColumnOrName) -> Columns:
        if all(isinstance(arg, str) for arg in args):
            return cached_build(SparkContext.getOrCreate(), *args)
        return build(*args)

    return wrapper
