"""A table in a relational database. Requires the database's JDBC driver jar."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinlane.sources.commit_log import validate_label
from twinlane.sources.scratch import materialized

CONF_PREFIX = "spark.twinlane.jdbc."

_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table. ``options`` are Spark JDBC options, such as ``user``, ``password`` or ``numPartitions``."""

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    mode: str = "overwrite"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, **defaults: str) -> "JdbcTable":
        """Build an instance from the ``url``, ``table``, ``mode`` and options set under ``spark.twinlane.jdbc.*``."""
        settings = {**defaults, **cls.settings(spark)}
        missing = [
            CONF_PREFIX + name for name in ("url", "table") if name not in settings
        ]
        if missing:
            raise ValueError(f"set {' and '.join(missing)}")
        return cls(
            spark,
            settings.pop("url"),
            settings.pop("table"),
            settings.pop("mode", "overwrite"),
            settings,
        )

    @staticmethod
    def settings(spark: SparkSession) -> dict[str, str]:
        return {
            name.removeprefix(CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(CONF_PREFIX)
        }

    def write(self, rows: DataFrame) -> None:
        """Write in the configured mode, creating the table if it does not exist."""
        if self.mode == "overwrite":
            self.replace(rows)
        else:
            self._save(rows, self.mode)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Atomically replace the table's rows.

        The rows are first written to ``<table>_staged``. One transaction then deletes the old rows and inserts the
        new ones, so readers never see a partial table, and its indexes and grants are preserved.
        """
        self._transaction(f"DELETE FROM {self.table}", self._stage(rows))

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows with exactly-once semantics if ``label`` is given, and at-least-once otherwise.

        Labelled rows are first written to ``<table>_staged``. One transaction then copies them into the table and
        records the label in ``<table>_labels``, which is used to detect replays.
        """
        if not label:
            self._save(rows, "append")
            return
        ddl_options = {"createTableColumnTypes": "label VARCHAR(200)"}
        label_table = JdbcTable(
            self.spark,
            self.url,
            f"{self.table}_labels",
            options={**self.options, **ddl_options},
        )
        label_table._save(self.spark.createDataFrame([], "label string"), "ignore")
        if not label_table.read().filter(col("label") == label).isEmpty():
            return
        self._transaction(
            self._stage(rows),
            f"INSERT INTO {label_table.table} VALUES ('{validate_label(label)}')",
        )

    def read(self, partition_column: str | None = None) -> DataFrame:
        """Read the table, in parallel ranges of the numeric ``partition_column`` if one is given."""
        options = self._options()
        if partition_column:
            quoted_column = self._quoted(partition_column)
            lower_bound, upper_bound = self._one_row(
                f"MIN({quoted_column}) AS low, MAX({quoted_column}) AS high"
            )
            if lower_bound is not None:
                options.update(
                    partitionColumn=partition_column,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                )
        return self.spark.read.load(format="jdbc", dbtable=self.table, **options)

    def _stage(self, rows: DataFrame) -> str:
        """Load the staging table, create the target table if needed, and return the INSERT that copies the rows.

        A task that commits just before its executor is lost is retried and inserts duplicates. A row count check
        detects this, and the staging table is then reloaded. ``rows`` is materialized once to shared storage.
        """
        staging_table = JdbcTable(
            self.spark, self.url, f"{self.table}_staged", options=self.options
        )
        with materialized(rows, self.spark) as materialized_df:
            expected_count = materialized_df.count()
            for _ in range(_STAGING_ATTEMPTS):
                staging_table._save(materialized_df, "overwrite")
                if staging_table._one_row("COUNT(*) AS n")[0] == expected_count:
                    self._save(materialized_df.limit(0), "ignore")
                    columns = ", ".join(map(self._quoted, rows.columns))
                    return f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table.table}"
        raise RuntimeError(
            f"{staging_table.table} does not hold the {expected_count} rows written to it"
        )

    def _options(self) -> dict[str, str]:
        return {
            "numPartitions": "16",
            "batchsize": "5000",
            "fetchsize": "5000",
            **self.options,
            "url": self.url,
        }

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _transaction(self, *statements: str) -> None:
        properties = self.spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _one_row(self, aggregates: str) -> tuple:
        query = f"SELECT {aggregates} FROM {self.table}"
        return self.spark.read.load(
            format="jdbc", query=query, **self._options()
        ).first()

    def _save(self, rows: DataFrame, mode: str) -> None:
        rows.write.save(format="jdbc", mode=mode, dbtable=self.table, **self._options())
