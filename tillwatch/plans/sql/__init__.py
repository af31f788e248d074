"""DuckDB reference queries that define each job's expected output, over views named after the input tables.

These queries favour clarity over scalability. The tests compare each job with the query of the same name.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)
_SHARED_TABLES_FILE = "_shared_tables.sql"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and name != _SHARED_TABLES_FILE
    )


def with_shared_tables(query: str) -> str:
    """Wrap ``query`` so it can reference the shared CTEs, such as ``bronze`` and ``silver``."""
    return f"{(_SQL_DIR / _SHARED_TABLES_FILE).read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def load_statement(name: str) -> str:
    """Load a job's reference query, including the shared CTEs."""
    return with_shared_tables((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
