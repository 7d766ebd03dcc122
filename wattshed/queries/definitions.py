"""Reference implementations of the queries in DuckDB SQL over the same tables, used to verify results independently.

``sql/<name>.sql`` contains one ``SELECT``. An optional first line ``-- uses: a, b`` lists the other files it
depends on, which are included as CTEs.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def has_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for ``name``, with its dependencies as materialized CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    first_line, ctes = sql.partition("\n")[0], {}
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            ctes |= _resolve_dependencies(dependency.strip())
    return ctes | {name: sql}
