"""Reference SQL queries for the job results, run in DuckDB over views named after the raw tables.

They are written for clarity rather than scale and share no logic with the Spark code, so the tests
can validate each job against them. Each query lives in ``<name>.sql`` next to its job. A
``-- uses: a, b`` line makes the queries ``a`` and ``b`` available as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_find_sql_files())


def _resolve_dependencies(name: str, sql_files: dict[str, Path]) -> dict[str, str]:
    """Return the SQL of a query and its transitive dependencies by name, dependencies first."""
    sql = sql_files[name].read_text(encoding="utf-8")
    queries = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            queries |= _resolve_dependencies(dependency, sql_files)
    return queries | {name: sql}


def build_query(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies inlined as CTEs."""
    queries = _resolve_dependencies(name, _find_sql_files())
    ctes = [f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items()]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
