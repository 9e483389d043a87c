"""Reference SQL for validating query results with DuckDB.

A query's reference SQL is in a `.sql` file of the same name next to its code, written for clarity
rather than scale. Shared CTEs have their own files and are included with a directive such as
`-- uses: loans, scored(applicants)`. The second form replaces `{rows}` in `scored.sql` with
`applicants` and names the resulting CTE `scored_applicants`.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def exists(name: str) -> bool:
    """Return whether the named query has reference SQL. Estimates and trained models have none."""
    return name in _files()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over views named after the input tables."""
    ctes = _resolve_ctes(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {list(ctes)[-1]}"


def _resolve_ctes(reference: str) -> dict[str, str]:
    name, _, source_table = reference.rstrip(")").partition("(")
    sql = _files()[name].read_text(encoding="utf-8").replace("{rows}", source_table)
    ctes: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                ctes.update(_resolve_ctes(dependency.strip()))
    return {**ctes, f"{name}_{source_table}" if source_table else name: sql}


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
