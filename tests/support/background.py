"""Run queries concurrently. Query planning dominates runtime on small tables, so this saves minutes."""

from concurrent.futures import ThreadPoolExecutor


def run_queries_concurrently(spark, source_dir, queries):
    """Return completed futures by query name. Each `result()` returns an Arrow table or raises the query's error."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(_run_query, query, spark, source_dir)
            for name, query in queries.items()
        }


def _run_query(query, spark, source_dir):
    return query(spark, source_dir).toArrow()
