"""Keyed tables registered in the Spark catalog so that SQL can query them by name."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twinlane.sources import storage
from twinlane.sources.keyed_table import KeyedTable

_PATH, _KEY = "twinlane.path", "twinlane.key"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable(KeyedTable):
    """A keyed catalog table with last-write-wins semantics.

    A catalog table has a single location, so each upsert writes a new snapshot and then points the table at it.
    Queries see either the old snapshot or the new one. This suits batches about as large as the table; for small
    batches use a plain ``KeyedTable``.
    """

    def __init__(self, spark: SparkSession, name: str):
        properties = dict(
            spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}).collect()
        )
        if _KEY not in properties:
            raise ValueError(f"{name} was not declared by create_table")
        key_columns = properties[_KEY].split(",")
        super().__init__(
            spark,
            properties[_PATH],
            key_columns,
            compact_every=None,
            schema=spark.table(name).schema,
        )
        self.name = name

    def upsert(
        self, rows: DataFrame, label: str = "", order_by: Sequence[str] = ()
    ) -> None:
        super().upsert(rows, label, order_by)
        self.publish()

    def publish(self) -> None:
        """Set the catalog table's location to the latest snapshot."""
        for snapshot in self.files.live_writes():
            statement = f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {_quote_sql_literal(self.files.location(snapshot))}"
            self.spark.sql(statement, {"name": self.name})


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    key_columns: Sequence[str],
    path: str,
) -> CatalogTable:
    """Create a keyed catalog table under ``path`` if it does not exist. Existing data is preserved."""
    empty_dir = f"{path}/empty"
    storage.make_dirs(spark, empty_dir)
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()})
        USING parquet LOCATION {_quote_sql_literal(empty_dir)}
        TBLPROPERTIES ('{_PATH}' = {_quote_sql_literal(path)}, '{_KEY}' = {_quote_sql_literal(",".join(key_columns))})
        """,
        {"name": name},
    )
    table = CatalogTable(spark, name)
    table.publish()
    return table


def query_table(
    spark: SparkSession,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    **views: DataFrame,
) -> DataFrame:
    """Run ad-hoc SQL over catalog tables and ``views``, which are registered by name as temporary views."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, dict(parameters or {}))
