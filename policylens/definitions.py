"""Reference SQL definitions of the queries, stored in each package's `sql` directory.

They are written for DuckDB and specify the expected results without regard for scalability; the
tests validate the Spark implementations against them. A file declares its dependencies in
`-- uses:` headers. It defines the query matching its file name, unless a `-- query:` header
overrides that.
"""

import re
from pathlib import Path

_SQL_BY_NAME = {
    path.stem: path.read_text(encoding="utf-8")
    for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def _parse_header(name: str, label: str) -> list[str]:
    lines = re.findall(rf"^-- {label}: (.+)$", _SQL_BY_NAME[name], re.MULTILINE)
    return [entry for line in lines for entry in line.split(", ")]


_SQL_NAME_BY_QUERY = {
    query: name
    for name in _SQL_BY_NAME
    for query in _parse_header(name, "query") or [name]
}


def has_definition(query: str) -> bool:
    return query in _SQL_NAME_BY_QUERY


def build_sql_definition(query: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    name = _SQL_NAME_BY_QUERY[query]
    ctes = ",\n".join(
        f"{cte_name} as (\n{_SQL_BY_NAME[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"with {ctes}\nselect * from {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return `name` and its transitive dependencies, each listed after its own dependencies."""
    return [
        cte_name
        for dependency in _parse_header(name, "uses")
        for cte_name in _resolve_dependencies(dependency)
    ] + [name]
