"""Build DuckDB statements from the ``.sql`` files next to the query modules.

Each file is one SELECT over the raw tables. A ``-- uses: a, b`` comment includes other files as CTEs
of the same name, and ``$a`` inlines another full statement as a subquery, for use with an overridden table.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_STATEMENT_REF_PATTERN = re.compile(r"\$([a-z_]+)")


@cache
def statement(name: str) -> str:
    """Return self-contained SQL for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_render_sql_body(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(SQL_FILES[name].read_text())
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [cte for dep in direct_deps for cte in _resolve_dependencies(dep)] + [name]
        )
    )


def _render_sql_body(name: str) -> str:
    return _STATEMENT_REF_PATTERN.sub(
        lambda match: f"({statement(match[1])})", SQL_FILES[name].read_text()
    )
