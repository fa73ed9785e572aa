"""Small-file compaction for the lake."""

from pyspark.sql import DataFrame

from twinlane.functions.times import to_utc_date
from twinlane.sources.folder_table import FolderTable

RECORDS_PER_FILE = 1_000_000


def compact_lake(
    uploads_df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> FolderTable:
    """Write all uploads unchanged to Parquet, partitioned by UTC date. The source is not modified.

    Rebalancing coalesces a small daily partition into one file and splits a large one across many tasks.
    """
    table = FolderTable(
        uploads_df.sparkSession,
        path,
        options={"maxRecordsPerFile": str(records_per_file)},
    )
    rebalanced_df = uploads_df.withColumn("lake_day", to_utc_date("modified_at")).hint(
        "rebalance", "lake_day"
    )
    table.replace(rebalanced_df, partition_by=["lake_day"])
    return table
