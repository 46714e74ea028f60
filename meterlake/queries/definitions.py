"""Independent DuckDB SQL definitions of the queries, used as a reference in tests.

Each file in ``sql/`` is one SELECT, named for what it computes. It references input tables by name
and declares dependencies on other files in its first line, such as ``-- uses: a, b as c``.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def exists(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a single SQL statement for a definition, with all its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_ctes(name, name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_ctes(name: str, alias: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    ctes: dict[str, str] = {}
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for tokens in map(
            str.split, first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            ctes |= _resolve_ctes(tokens[0], tokens[-1])
    return ctes | {alias: sql}
