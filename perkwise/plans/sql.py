"""Reference SQL queries for the jobs, in DuckDB's dialect.

The queries are stored next to the jobs as ``<name>.sql``. They favour clear correctness over speed,
and the tests compare job output against them. A ``-- uses: a, b`` line makes the queries ``a`` and
``b`` available as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def sql_for(name: str) -> str:
    """Build a self-contained query over the raw tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})"
        for cte_name, query in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(query):
        for dependency in line.split(", "):
            dependencies |= _resolve_dependencies(dependency)
    return dependencies | {name: query}
