"""A keyed table in Cassandra. Requires the Spark Cassandra connector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FORMAT = "org.apache.spark.sql.cassandra"
_CATALOG = "twinlane_cassandra"
_CATALOG_CLASS = "com.datastax.spark.connector.datasource.CassandraCatalog"


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra table. ``options``, such as ``spark.cassandra.connection.host``, are passed to the connector."""

    spark: SparkSession
    keyspace: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def declare(self, schema: StructType, key_columns: Sequence[str]) -> None:
        """Create the table in its keyspace if it does not exist."""
        self.spark.conf.set(f"spark.sql.catalog.{_CATALOG}", _CATALOG_CLASS)
        for option, value in self.options.items():
            self.spark.conf.set(f"spark.sql.catalog.{_CATALOG}.{option}", value)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) "
            f"USING cassandra PARTITIONED BY ({', '.join(key_columns)})",
            {"name": f"{_CATALOG}.{self.keyspace}.{self.table}"},
        )

    def create(self, rows: DataFrame) -> None:
        """Seed an existing table with ``rows``. Do nothing if it already contains data."""
        if self.read().isEmpty():
            self.upsert(rows)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert rows with unique keys. Cassandra inserts overwrite by key, so the write is idempotent."""
        rows.write.save(
            format=_FORMAT,
            mode="append",
            keyspace=self.keyspace,
            table=self.table,
            **self.options,
        )

    def read(self) -> DataFrame:
        return self.spark.read.load(
            format=_FORMAT, keyspace=self.keyspace, table=self.table, **self.options
        )
