"""Reference SQL that the tests use to verify query results.

Each query's reference SQL is a ``.sql`` file of the same name in its package, in DuckDB's dialect.
``$name`` is a placeholder for the subquery in ``shared_sql/name.sql``.
"""

from collections.abc import Callable
from importlib.resources import files
from string import Template


def expected_sql(query: Callable) -> str | None:
    """Return the expanded reference SQL for a query function, or None if it has none."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    return expand(sql_file.read_text()) if sql_file.is_file() else None


def expand(statement: str) -> str:
    """Recursively replace ``$name`` placeholders with their shared subqueries."""
    template = Template(statement)
    shared_sql_dir = files(__package__) / "shared_sql"
    subqueries = {
        name: f"({expand((shared_sql_dir / f'{name}.sql').read_text())})"
        for name in template.get_identifiers()
    }
    return template.substitute(subqueries)
