"""Load the `.sql` files that provide a plain DuckDB reference implementation of each job.

The tests validate the Spark jobs against these queries. A file may read the source tables and
reference the results of other files by name.
"""

import re
from graphlib import TopologicalSorter
from importlib import import_module
from pathlib import Path


class SqlDefinitions(dict[str, str]):
    """The contents of the SQL files in the given packages, keyed by file stem."""

    def __init__(self, *packages: str):
        folders = [
            Path(folder)
            for package in packages
            for folder in import_module(package).__path__
        ]
        super().__init__(
            {
                file.stem: file.read_text("utf-8")
                for folder in folders
                for file in folder.rglob("*.sql")
            }
        )

    def standalone(self, name: str) -> str:
        """Build a single query that reads only source tables, with its dependencies inlined as CTEs."""
        dependencies, pending = {}, [name]
        while pending:
            if (current := pending.pop()) not in dependencies:
                tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self[current])
                dependencies[current] = [table for table in tables if table in self]
                pending += dependencies[current]
        ctes = [
            f"{cte} AS MATERIALIZED (\n{self[cte]})"
            for cte in TopologicalSorter(dependencies).static_order()
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
