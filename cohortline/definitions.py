"""Reference definitions of each query, written in DuckDB SQL over the input tables.

Each SQL file is in the ``sql`` directory of the package that implements the query. The SQL favors
readability over performance, and the tests validate the Spark jobs against it. A
``-- uses: a, b`` directive declares dependencies on other definitions.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definitions() -> list[str]:
    """Return the names of all SQL definitions, including shared intermediate queries."""
    return sorted(_SQL_FILES)


def load_definition(name: str) -> str:
    """Return a definition as runnable SQL, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH RECURSIVE {cte_clauses}\nSELECT * FROM {name}"
