"""Output helpers for queries that persist a table."""

from pyspark.sql import DataFrame

from twinlane.sources.folder_table import FolderTable
from twinlane.sources.scratch import create_scratch_dir


def write_table(df: DataFrame, target: str | None) -> FolderTable:
    """Overwrite the table at ``target`` with ``df``. Without a target, use a temporary application-scoped table."""
    table = FolderTable(
        df.sparkSession, target or create_scratch_dir(df.sparkSession, "table")
    )
    table.replace(df)
    return table
