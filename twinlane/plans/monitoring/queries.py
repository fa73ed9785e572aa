"""Health monitoring for the databases that host the serving and speed tables."""

from pyspark.sql import DataFrame, SparkSession
from twinlane.plans.outputs import write_table
from twinlane.sources.datasets import load, table_path
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.scratch import create_scratch_dir


def _load_scrapes_and_specs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the scrapes and metric specs. All scrape columns are read, since a spec may reference any of them."""
    scrape_dfs = [
        spark.read.parquet(table_path(data_dir, name))
        for name in ("table_stats", "server_status")
    ]
    return [*scrape_dfs, load(spark, data_dir, "metric_specs")]
