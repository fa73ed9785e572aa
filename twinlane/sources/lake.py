"""Readers for the raw JSON data lake. Every layout yields rows with the unmodified payload text in ``content``."""

from dataclasses import dataclass
from enum import Enum
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from twinlane.operators.inference import project_to_schema, infer_schema
from twinlane.operators.parsing import (
    MEMBERS_COL,
    with_is_json_object,
    with_json_members,
)
from twinlane.sources import storage
from twinlane.sources.datasets import SCHEMAS
from twinlane.sources.folder_table import FolderTable

# Spark's default JSON timestamp format would lose microsecond precision.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}

_LANDED_SCHEMA = "msg_partition bigint, msg_offset bigint, msg_time timestamp, msg_sequence bigint, content string"
_PACKED_MARKER = "_packed"
# Raw files above this size are treated as JSON Lines and split across tasks instead of being read whole.
_MAX_PAYLOAD_BYTES = 64 << 20

# Source metadata column added by ``read_json_lake``.
ORIGIN_COL = "_origin"


class LakeLayout(Enum):
    """Storage layout of the payloads in a lake."""

    FILES = "files"
    """One payload per file, as uploaded by a plain consumer."""

    PACKED = "packed"
    """JSON Lines with one upload per line: ``file_path``, ``modified_at`` and ``content``."""

    LANDED = "landed"
    """JSON Lines with one message and its partition and offset per line, in one directory per landing job run."""


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    path: str
    layout: LakeLayout = LakeLayout.LANDED

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Lake":
        """Open the lake at ``path``, detecting its layout from the directory contents."""
        if cls(spark, path).runs().exists():
            return cls(spark, path)
        return cls(
            spark,
            path,
            (
                LakeLayout.PACKED
                if storage.exists(spark, f"{path}/{_PACKED_MARKER}")
                else LakeLayout.FILES
            ),
        )

    @property
    def version(self) -> tuple[str, ...]:
        """The columns that identify a payload and order payloads from oldest to newest."""
        if self.layout is LakeLayout.LANDED:
            return ("msg_time", "msg_sequence", "msg_partition", "msg_offset")
        return ("modified_at", "file_path")

    def runs(self, max_records_per_file: int = 0) -> FolderTable:
        """Return the table backing a ``LANDED`` lake. A ``max_records_per_file`` of 0 means no limit."""
        if self.layout is not LakeLayout.LANDED:
            raise ValueError(
                f"a lake of layout {self.layout.value!r} has no landing runs"
            )
        options = {**JSON_OPTIONS, "maxRecordsPerFile": str(max_records_per_file)}
        return FolderTable(
            self.spark,
            f"{self.path}/messages",
            _LANDED_SCHEMA,
            "json",
            options,
            compact_every=None,
        )

    def read(self) -> DataFrame:
        """Read all payloads, including empty ones."""
        if self.layout is LakeLayout.LANDED:
            return self.runs().read()
        uploads_df = self._uploads(self.spark.read)
        return (
            uploads_df.unionByName(self._empty_files())
            if self.layout is LakeLayout.FILES
            else uploads_df
        )

    def records(self) -> DataFrame:
        """Like ``read``, but split a raw file into one row per line if its first line is a JSON object."""
        if self.layout is not LakeLayout.FILES:
            return self.read()
        is_large = col("_metadata.file_size") > _MAX_PAYLOAD_BYTES
        content = col("content")
        files_df, lines_df = (
            self.spark.read.text(self.path, wholetext, recursiveFileLookup=True)
            for wholetext in (True, False)
        )
        lines = regexp_extract_all(content, lit(r"\S[^\n]*"), 0)
        small_df = with_is_json_object(
            _to_uploads(files_df.filter(~is_large)),
            when(size(lines) > 1, get(lines, 0)),
        )
        exploded_df = small_df.withColumn(
            "content", explode(when(col("is_object"), lines).otherwise(array(content)))
        )
        large_df = _to_uploads(lines_df.filter(is_large)).filter(content.rlike(r"\S"))
        return (
            exploded_df.drop("is_object")
            .unionByName(large_df)
            .unionByName(self._empty_files())
        )

    def stream(self) -> DataFrame:
        """Stream each upload once, regardless of file age. Spark's file source skips zero-byte files."""
        if self.layout is LakeLayout.LANDED:
            raise ValueError(
                "a landed lake mirrors its topic; stream the topic instead"
            )
        storage.make_dirs(self.spark, self.path)
        return self._uploads(self.spark.readStream.option("maxFileAge", "36500d"))

    def _uploads(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.option("recursiveFileLookup", "true")
        if self.layout is LakeLayout.PACKED:
            return reader.load(self.path, "json", SCHEMAS["lake_files"], **JSON_OPTIONS)
        return _to_uploads(reader.text(self.path, wholetext=True))

    def _empty_files(self) -> DataFrame:
        """Find zero-byte files with an anti join, since Spark lists but does not scan them. No file is opened."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup="true"
        )
        normalized_path = regexp_replace("file_path", "^([^/]*:)///", "$1/").alias(
            "file_path"
        )
        scanned_df = files_df.select("_metadata.file_path").select(normalized_path)
        empty_files = (
            _list_input_files(files_df)
            .select(normalized_path)
            .join(scanned_df, "file_path", "anti")
            .toArrow()
        )
        mtimes_ms = [
            storage.get_modification_time_ms(self.spark, unquote(path))
            for path in empty_files["file_path"].to_pylist()
        ]
        empty_files_df = self.spark.createDataFrame(
            empty_files.append_column("millis", pa.array(mtimes_ms, pa.int64()))
        )
        return empty_files_df.select(
            "file_path",
            timestamp_millis("millis").alias("modified_at"),
            lit("").alias("content"),
        )


def _to_uploads(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("content"),
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file of ``df`` without transferring the listing to Python."""
    spark = df.sparkSession
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("file_path")


def read_json_lake(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a lake of any layout into a DataFrame with one row per record and one column per top-level field.

    If ``schema`` is omitted, it is inferred from all records in an extra pass. The first column, ``ORIGIN_COL``, is a
    struct of the lake's ``version`` columns and ``unreadable``, the raw text of a record that is not a JSON object.
    """
    lake = Lake.at(spark, path)
    content = col("content")
    parsed_df = with_json_members(lake.records(), content)
    target_schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or infer_schema(parsed_df)
    )
    origin = struct(
        *lake.version, when(isnull(MEMBERS_COL), content).alias("unreadable")
    )
    return project_to_schema(
        parsed_df, content, target_schema, keep=[origin.alias(ORIGIN_COL)]
    )


def pack_uploads(
    uploads_df: DataFrame, path: str, max_records_per_file: int = 0
) -> Lake:
    """Write uploads ``(file_path, modified_at, content)`` to a new ``PACKED`` lake."""
    records_df = uploads_df.select("file_path", "modified_at", "content")
    records_df.write.options(
        maxRecordsPerFile=max_records_per_file, **JSON_OPTIONS
    ).json(path)
    storage.make_dirs(uploads_df.sparkSession, f"{path}/{_PACKED_MARKER}")
    return Lake(uploads_df.sparkSession, path, LakeLayout.PACKED)
