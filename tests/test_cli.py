"""Tests for the CLI that a scheduler uses to run jobs in sequence."""

import pytest
from twinlane.cli import main, open_serving_table, open_topic
from twinlane.plans.statements import load_sql_statements

SQL = load_sql_statements()


@pytest.fixture
def run(spark):
    def run_command(*args, **options):
        main(
            [
                *args,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ],
            spark,
        )

    return run_command


def test_uri_scheme_selects_connector(spark):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/posts")
    assert (topic.options["kafka.bootstrap.servers"], topic.name) == (
        "one.example:9092,two.example:9092",
        "posts",
    )
    table = open_serving_table(spark, "cassandra://social/posts")
    assert (table.keyspace, table.table) == ("social", "posts")
