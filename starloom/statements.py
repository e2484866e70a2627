"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

Each query lives in `sql/<name>.sql` next to its job and is written for clarity rather than scale. The tests compare
every job with its reference query. A query can read source tables and refer to other queries by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def has_statement(name: str) -> bool:
    """Return whether a reference query exists for `name`."""
    return name in _find_sql_files()


def build_statement(name: str, **overrides: str) -> str:
    """Build the SQL for `name`, with its dependencies included as CTEs so that it needs only source tables.

    `overrides` maps query names to replacement SQL.
    """
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        sql = (
            overrides.get(query_name)
            or _find_sql_files()[query_name].read_text(encoding="utf-8").strip()
        )
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if has_statement(dependency) and dependency not in ctes:
                add_cte(dependency)
        ctes[query_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql}\n)" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
