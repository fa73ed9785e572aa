"""The standard input tables. Each is a Parquet file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "post_requests": "request_id bigint, received_at timestamp, body string",
    "topic_messages": """
        msg_offset bigint, msg_partition bigint, topic string, msg_time timestamp, msg_time_type int,
        msg_key binary, msg_value binary""",
    "consumer_commits": """
        commit_id bigint, consumer_group string, msg_partition bigint, next_offset bigint,
        committed_at timestamp""",
    "lake_files": "file_path string, modified_at timestamp, content string",
    "raw_posts": """
        record_id bigint, sent_at timestamp, landed_at timestamp, category string, index bigint,
        unique_id string, title string, description string, follower_count string, tag_list string,
        is_image_or_video string, image_src string, downloaded bigint, save_location string""",
    "serving_posts": """
        id_index bigint, title string, category string, unique_id string, description string,
        follower_count string, tag_list string, is_image_or_video string, image_src string, downloaded int,
        save_location string, written_at timestamp""",
    "feed_posts": "post_id bigint, category string, title string, description string, tag_list string",
    "table_ops": """
        op_id bigint, ts timestamp, datname string, schemaname string, relname string, is_replica boolean,
        op string, n_rows bigint""",
    "table_stats": """
        server_id bigint, scraped_at timestamp, datname string, schemaname string, relname string,
        seq_scan bigint, seq_tup_read bigint, idx_scan bigint, idx_tup_fetch bigint, n_tup_ins bigint,
        n_tup_upd bigint, n_tup_del bigint, n_tup_hot_upd bigint, n_live_tup bigint, n_dead_tup bigint,
        n_mod_since_analyze bigint, last_vacuum timestamp, last_autovacuum timestamp, last_analyze timestamp,
        last_autoanalyze timestamp, vacuum_count bigint, autovacuum_count bigint, analyze_count bigint,
        autoanalyze_count bigint""",
    "server_status": """
        server_id bigint, scraped_at timestamp, in_recovery boolean, last_replay_at timestamp,
        started_at timestamp""",
    "metric_specs": "query_name string, column_name string, kind string, help string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
