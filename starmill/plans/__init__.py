"""Flight warehouse jobs, with one package per subject area.

Each package has a `queries` module whose functions take a SparkSession and the source table
directory. Jobs that write tables also take `warehouse_dir`; without it they use temporary storage
that lasts for the lifetime of the Spark application. The accompanying `.sql` files define the same
results for DuckDB, and the tests compare the two.
"""
