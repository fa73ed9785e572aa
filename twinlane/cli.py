"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from twinlane.jobs import (
    archive,
    batch,
    compaction,
    ingest,
    landing,
    metrics_export,
    upkeep,
)
from twinlane.plans.registry import discover_queries
from twinlane.record import SERVING_COLUMNS, SERVING_KEY, SERVING_SCHEMA
from twinlane.session import build_session
from twinlane.sources.cassandra import CassandraTable
from twinlane.sources.catalog import query_table
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.jdbc import JdbcTable
from twinlane.sources.kafka import KafkaTopic
from twinlane.sources.keyed_table import KeyedTable
from twinlane.sources.lake import Lake, LakeLayout, read_json_lake
from twinlane.sources.topic import DEFAULT_PARTITIONS, EARLIEST, LATEST, LogTopic, Topic
from twinlane.streaming import speed
from twinlane.streaming.progress import ProgressLog
from twinlane.streaming.repeats import build_deduplication_job
from twinlane.streaming.runner import StreamJob
from twinlane.streaming.windows import build_hourly_category_counts

_TOPIC_HELP = "folder of a topic log, or kafka://SERVERS/NAME"
_TABLE_HELP = "folder of a keyed table, or cassandra://KEYSPACE/TABLE"
_LABEL_HELP = "name of this run; repeating a run under the same label adds nothing"
_PARTITIONS_HELP = "how many partitions of a topic log the messages are spread over"
_WRITTEN_POSTS_HELP = "keyed or Parquet table of posts with id_index and written_at"
_INTERVAL_HELP = "such as '30 seconds'; without it the job catches up and ends"
_OUTPUT_HELP = "new folder for the result; without it the first rows are shown"


def open_topic(
    spark: SparkSession, address: str, num_partitions: int = DEFAULT_PARTITIONS
) -> Topic:
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.lstrip("/"))
    return LogTopic(spark, address, partitions=num_partitions)


def open_serving_table(
    spark: SparkSession, address: str
) -> KeyedTable | CassandraTable:
    url = urlsplit(address)
    if url.scheme == "cassandra":
        return CassandraTable(spark, url.netloc, url.path.lstrip("/"))
    return KeyedTable(spark, address, [SERVING_KEY])


def open_speed_table(spark: SparkSession, address: str) -> speed.MicroBatchSink:
    if address == "console":
        return speed.ConsoleSink()
    return (
        JdbcTable.from_settings(spark)
        if address == "jdbc"
        else FolderTable(spark, address)
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish valid requests to the topic and quarantine the rest."""
    requests_df = spark.read.parquet(args.requests)
    quarantine_table = FolderTable(spark, args.quarantine)
    ingest.ingest_requests(
        requests_df,
        open_topic(spark, args.topic, args.partitions),
        quarantine_table,
        args.label,
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Copy the offset range between two timestamps to another topic."""
    source = open_topic(spark, args.topic)
    target = open_topic(spark, args.target)
    ingest.replay_range(source, target, args.start, args.end, args.label)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Incrementally land new topic messages in the lake."""
    job = landing.Landing(
        open_topic(spark, args.topic),
        Lake(spark, args.lake),
        records_per_file=args.records_per_file,
    )
    job.run(args.max_offsets)


def _land_first(spark: SparkSession, args: Namespace) -> None:
    """Land the topic's first messages as one numbered file each."""
    landing.land_first_batch(open_topic(spark, args.topic), args.folder, args.size)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show a sample of cleaned posts from the lake."""
    batch.preview(Lake(spark, args.lake, LakeLayout(args.layout)), args.rows).show(
        args.rows
    )


def _batch(spark: SparkSession, args: Namespace) -> None:
    """Clean the whole lake and upsert it into the serving table."""
    table = open_serving_table(spark, args.table)
    if isinstance(table, CassandraTable):
        table.declare(SERVING_SCHEMA, [SERVING_KEY])
    if args.start_from:
        table.create(spark.read.parquet(args.start_from).select(*SERVING_COLUMNS))
    batch.run_daily_batch(
        Lake(spark, args.lake, LakeLayout(args.layout)),
        table,
        FolderTable(spark, args.rejects),
    )


def _batch_lane(spark: SparkSession, args: Namespace) -> None:
    """Load requests into a catalog table via the topic and the lake."""
    batch.run_batch_lane(
        spark.read.parquet(args.requests),
        args.root,
        args.table_name,
        args.label,
        args.partitions,
    )


def _append_weeks(spark: SparkSession, args: Namespace) -> None:
    """Upsert archived records into a keyed table in weekly batches."""
    archive.append_by_week(
        spark.read.parquet(args.records),
        archive.open_weekly_posts_table(spark, args.table),
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a lake of uploads into a few large files per day."""
    compaction.compact_lake(
        Lake(spark, args.lake, LakeLayout(args.layout)).read(),
        args.target,
        args.records_per_file,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Clean the topic's messages and stream them to the speed table."""
    topic = open_topic(spark, args.topic)
    table = open_speed_table(spark, args.target)
    speed.start_speed_lane(
        topic, table, args.mode, args.checkpoint, args.start, args.interval
    ).awaitTermination()


def _read_written_posts(spark: SparkSession, path: str) -> DataFrame:
    table = KeyedTable(spark, path, [SERVING_KEY])
    return table.read() if table.exists() else spark.read.parquet(path)


def _upkeep(spark: SparkSession, args: Namespace) -> None:
    """Prune speed table rows covered by the serving table, compact the rest and print superseded directories."""
    table = FolderTable(spark, args.speed)
    upkeep.maintain_speed_table(table, _read_written_posts(spark, args.serving))
    print(*table.superseded(), sep="\n")


def _stream_with_upkeep(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's messages to the speed table and run maintenance between micro-batches."""
    messages_df = open_topic(spark, args.topic).stream(args.checkpoint, args.start)
    table = FolderTable(spark, args.speed)
    retention = (
        None if args.expire_after is None else timedelta(minutes=args.expire_after)
    )
    job = upkeep.build_speed_lane_with_maintenance(
        messages_df,
        table,
        lambda: _read_written_posts(spark, args.serving),
        args.every,
        retention,
    )
    job.start(args.checkpoint, args.interval).awaitTermination()


_STREAM_JOB_FACTORIES: dict[
    str, Callable[[SparkSession, DataFrame, str], StreamJob]
] = {
    "validate": lambda spark, messages_df, root: speed.build_validation_job(
        messages_df,
        FolderTable(spark, f"{root}/accepted"),
        FolderTable(spark, f"{root}/quarantine"),
    ),
    "upsert": lambda spark, messages_df, root: speed.build_post_upsert_job(
        messages_df,
        speed.get_live_posts_table(spark, f"{root}/posts"),
        FolderTable(spark, f"{root}/rejects"),
    ),
    "drop-resends": lambda spark, messages_df, root: build_deduplication_job(
        messages_df, FolderTable(spark, f"{root}/messages")
    ),
    "progress": lambda spark, messages_df, root: ProgressLog(
        spark, f"{root}/progress"
    ).job(messages_df),
    "categories": lambda spark, messages_df, root: build_hourly_category_counts(
        messages_df, f"{root}/categories"
    ).job,
}


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming job on the whole topic."""
    checkpoint_path = f"{args.root}/checkpoints/{args.job}"
    job = _STREAM_JOB_FACTORIES[args.job](
        spark, open_topic(spark, args.topic).stream(checkpoint_path), args.root
    )
    job.start(checkpoint_path, args.interval).awaitTermination()


def _metrics(spark: SparkSession, args: Namespace) -> None:
    """Export monitoring scrapes as samples of the metrics defined in the specs."""
    input_dfs = [
        spark.read.parquet(path)
        for path in (args.table_stats, args.server_status, args.specs)
    ]
    metrics_export.export_metrics(*input_dfs, FolderTable(spark, args.target))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against the posts, speed and lake views."""
    readers = {
        "posts": lambda address: open_serving_table(spark, address).read(),
        "speed": lambda path: FolderTable(spark, path).read(),
        "lake": lambda path: read_json_lake(spark, path),
    }
    views = {
        name: read(getattr(args, name))
        for name, read in readers.items()
        if getattr(args, name)
    }
    if any(
        len(set(map(str.lower, view.columns))) < len(view.columns)
        for view in views.values()
    ):
        spark.conf.set("spark.sql.caseSensitive", "true")
    _write_or_show(query_table(spark, args.statement, **views), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a directory of the standard tables."""
    _write_or_show(
        discover_queries()[args.name](spark, args.data_dir, **args.parameters),
        args.output,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twinlane", description="Batch and streaming ELT for social-media posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=handler)
        for option, help_text in required_options.items():
            sub.add_argument(
                "--" + option.replace("_", "-"), required=True, help=help_text
            )
        return sub

    layouts = [layout.value for layout in LakeLayout]

    sub = add_command(
        "ingest",
        _ingest,
        requests="Parquet table of requests",
        topic=_TOPIC_HELP,
        quarantine="folder",
    )
    sub.add_argument("--label", default="", help=_LABEL_HELP)
    sub.add_argument(
        "--partitions", type=int, default=DEFAULT_PARTITIONS, help=_PARTITIONS_HELP
    )

    sub = add_command(
        "replay",
        _replay,
        topic=_TOPIC_HELP,
        target=_TOPIC_HELP,
        start="ISO time, included",
        end="ISO time, excluded",
    )
    sub.add_argument(
        "--label",
        default="",
        help="a new name for this run, to copy a range for a second time",
    )

    sub = add_command("land", _land, topic=_TOPIC_HELP, lake="folder")
    sub.add_argument(
        "--max-offsets", type=int, help="per partition; the rest is left to later runs"
    )
    sub.add_argument("--records-per-file", type=int, default=0)

    sub = add_command("land-first", _land_first, topic=_TOPIC_HELP, folder="new folder")
    sub.add_argument("--size", type=int, default=landing.FIRST_BATCH_SIZE)

    sub = add_command("preview", _preview, lake="folder")
    sub.add_argument("--layout", choices=layouts, default=LakeLayout.LANDED.value)
    sub.add_argument("--rows", type=int, default=batch.PREVIEW_ROWS)

    sub = add_command(
        "batch", _batch, lake="folder", table=_TABLE_HELP, rejects="folder"
    )
    sub.add_argument("--layout", choices=layouts, default=LakeLayout.LANDED.value)
    sub.add_argument(
        "--start-from", help="Parquet table of posts that a new table starts with"
    )

    sub = add_command(
        "batch-lane",
        _batch_lane,
        requests="Parquet table of requests",
        root="folder",
        table_name="SQL name",
    )
    sub.add_argument("--label", default="", help=_LABEL_HELP)
    sub.add_argument(
        "--partitions", type=int, default=DEFAULT_PARTITIONS, help=_PARTITIONS_HELP
    )

    add_command(
        "append-weeks",
        _append_weeks,
        records="Parquet table of archived records",
        table="folder",
    )

    sub = add_command("compact", _compact, lake="folder", target="folder")
    sub.add_argument(
        "--layout",
        choices=[LakeLayout.FILES.value, LakeLayout.PACKED.value],
        default=LakeLayout.FILES.value,
    )
    sub.add_argument(
        "--records-per-file", type=int, default=compaction.RECORDS_PER_FILE
    )

    target_help = (
        "folder, console, or jdbc for the table in the spark.twinlane.jdbc.* settings"
    )
    sub = add_command(
        "stream", _stream, topic=_TOPIC_HELP, target=target_help, checkpoint="folder"
    )
    sub.add_argument("--mode", choices=speed.WRITE_MODES, default="append")
    sub.add_argument(
        "--start",
        choices=[EARLIEST, LATEST],
        default=LATEST,
        help="matters at the first start only",
    )
    sub.add_argument("--interval", help=_INTERVAL_HELP)

    add_command(
        "upkeep",
        _upkeep,
        speed="folder that stream-with-upkeep writes",
        serving=_WRITTEN_POSTS_HELP,
    )

    sub = add_command(
        "stream-with-upkeep",
        _stream_with_upkeep,
        topic=_TOPIC_HELP,
        speed="folder",
        serving=_WRITTEN_POSTS_HELP,
        checkpoint="folder",
    )
    sub.add_argument(
        "--every", type=int, default=120, help="micro-batches between two upkeeps"
    )
    sub.add_argument(
        "--expire-after",
        type=float,
        help="minutes until this run removes files it has replaced",
    )
    sub.add_argument(
        "--start",
        choices=[EARLIEST, LATEST],
        default=LATEST,
        help="matters at the first start only",
    )
    sub.add_argument("--interval", help=_INTERVAL_HELP)

    sub = add_command(
        "watch",
        _watch,
        topic=_TOPIC_HELP,
        root="folder for the job's tables and checkpoint",
    )
    sub.add_argument("job", choices=_STREAM_JOB_FACTORIES)
    sub.add_argument("--interval", help=_INTERVAL_HELP)

    parquet_help = "Parquet table"
    add_command(
        "metrics",
        _metrics,
        table_stats=parquet_help,
        server_status=parquet_help,
        specs=parquet_help,
        target="folder",
    )

    sub = add_command("sql", _sql)
    sub.add_argument("statement")
    sub.add_argument("--posts", help=_TABLE_HELP)
    sub.add_argument("--speed", help="folder of a speed table")
    sub.add_argument(
        "--lake", help="folder of a lake in any layout, read with an inferred schema"
    )
    sub.add_argument("--output", help=_OUTPUT_HELP)

    sub = add_command("query", _query, data_dir="folder of the standard tables")
    sub.add_argument("name", choices=discover_queries(), metavar="NAME")
    sub.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="the query's other arguments, as a JSON object",
    )
    sub.add_argument("--output", help=_OUTPUT_HELP)
    sub.epilog = "\n".join(
        f"{name}: {_get_doc_summary(query)}"
        for name, query in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("twinlane").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
