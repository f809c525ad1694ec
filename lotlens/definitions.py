"""Reference SQL definitions of the job outputs.

Each ``sql/<name>.sql`` next to a job is a straightforward DuckDB equivalent of that job, not
optimised for scale. The tests compare their results. An optional first line ``-- uses: a, b``
declares the other statements that it references as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements, including those used only as dependencies."""
    return sorted(_SQL_FILES)


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    uses_match = re.match(r"-- uses: (.*)", sql)
    dependencies = {}
    for name in uses_match[1].split(", ") if uses_match else ():
        body = _SQL_FILES[name].read_text(encoding="utf-8")
        dependencies |= _resolve_dependencies(body) | {name: body}
    return dependencies


def build_sql_definition(name: str) -> str:
    """Return statement ``name`` with its dependencies as CTEs. It expects views named after the plant's tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})"
        for cte_name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
