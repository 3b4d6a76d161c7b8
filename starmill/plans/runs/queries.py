"""Build the full star schema from the raw tables and summarize the results per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.joins import look_up
from starmill.plans.fact.rows import FACT, FACT_COLUMNS
from starmill.plans.staging.aircraft import registry_tail, screening_columns
from starmill.plans.staging.flights import airport_code
from starmill.plans.star import Star, get_qualified_name
from starmill.sources.database import Database
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Warehouse
