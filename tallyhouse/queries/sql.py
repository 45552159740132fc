"""Assemble the queries' .sql files into standalone statements that DuckDB can run against the input tables."""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path


def sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the .sql files in this package and any extra directories, keyed by query name."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in sorted(directory.rglob("*.sql"))
    }


def statement(name: str, *extra_dirs: Path) -> str:
    """Build the SQL for a query, prepending the .sql files it references as CTEs in dependency order."""
    sql_by_name = {
        stem: path.read_text(encoding="utf-8")
        for stem, path in sql_files(*extra_dirs).items()
    }
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(
                re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
            ).intersection(sql_by_name)
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{table} AS (\n{sql_by_name[table]})"
        for table in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
