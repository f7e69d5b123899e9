"""DuckDB reference queries for cross-checking job results in a second engine.

Each query is a file in the ``sql`` directory next to the code it checks. It references input
tables by name, and can use other queries as tables by declaring them in a
``-- uses: first, second`` line. The queries favour clarity over speed and are meant for small data.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Return the query in ``<name>.sql`` with its dependencies expanded."""
    return expand_sql_dependencies(_load_sql_sources()[name])


def expand_sql_dependencies(sql: str, **tables: str) -> str:
    """Prepend CTEs to a query: first the given ``tables``, then its transitive dependencies."""
    ctes = dict(tables)

    def add_dependencies(query: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
        ):
            if name not in ctes:
                add_dependencies(_load_sql_sources()[name])
                ctes[name] = _load_sql_sources()[name]

    add_dependencies(sql)
    if not ctes:
        return sql
    clauses = ",\n".join(f"{name} AS (\n{query}\n)" for name, query in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{sql}\n)"


@cache
def _load_sql_sources() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
