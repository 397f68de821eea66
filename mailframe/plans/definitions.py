"""Reference DuckDB queries for the plans that can be expressed in SQL.

The queries in sql/ read the input tables by name. They are written for clarity rather than for
scale, and the tests validate each plan against its query. Shared CTEs are in sql/shared/ and are
referenced by file name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_plans() -> list[str]:
    return sorted(_read_sql_statements(_SQL_DIR))


def sql_definition(plan_name: str) -> str:
    """Return a plan's SQL as a self-contained query, prepending the shared CTEs it depends on."""
    shared_queries = _read_sql_statements(_SQL_DIR / "shared")
    required_ctes = {}

    def resolve_dependencies(statement: str) -> None:
        for name in re.findall(r"\w+", statement):
            if name in shared_queries and name not in required_ctes:
                resolve_dependencies(shared_queries[name])
                required_ctes[name] = f"{name} AS (\n{shared_queries[name]})"

    query = (_SQL_DIR / f"{plan_name}.sql").read_text()
    resolve_dependencies(query)
    return (
        f"WITH {', '.join(required_ctes.values())}\nFROM (\n{query})"
        if required_ctes
        else query
    )


def _read_sql_statements(directory) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in directory.iterdir()
        if entry.name.endswith(".sql")
    }
