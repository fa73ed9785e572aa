"""DuckDB statements for the parts of the corpus query results that can be expressed in SQL."""

from importlib.resources import files


def statement(name: str) -> str:
    """Read ``<name>.sql`` from the package that contains the queries."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
