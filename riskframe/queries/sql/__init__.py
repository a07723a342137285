"""Reference implementations of the queries in DuckDB SQL. The tests compare each query against its reference."""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with subqueries expanded, ready to run against views named after the tables."""
    return expand_subqueries(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
