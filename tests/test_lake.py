"""Test that lake reads preserve all records in every layout. The corrupt uploads are synthetic."""

import json
import os

import pytest
from pyspark.sql.functions import col, udf

from tests.compare import assert_rows_equal
from tests.samples import at, make_df, make_payload
from twinlane.jobs.batch import run_daily_batch
from twinlane.jobs.compaction import compact_lake
from twinlane.jobs.landing import Landing
from twinlane.operators import inference
from twinlane.operators.parsing import with_json_members
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.keyed_table import KeyedTable
from twinlane.sources.lake import ORIGIN_COL, Lake, LakeLayout, read_json_lake

RECORDS = [
    *[{"index": 1, "ratio": 1, "mixed": 1.50}] * 30,
    {"index": 2**40, "Index": "other", "ratio": 0.5, "mixed": "x", "void": None},
    {"late": True, "sizes": [1, 2.5], "owner": {"name": " a ", "ids": [7]}},
]


def write_files(base_dir, files):
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)
        os.utime(base_dir / name, (86_400, 86_400))
    return str(base_dir)


def parse_json_objects(spark, texts):
    return with_json_members(
        make_df(spark, zip(texts), "content string"), col("content")
    )


def test_schema_inference_reads_each_record_once_with_nested_data(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(text):
        read_count.add(1)
        return text

    texts = [*map(json.dumps, RECORDS), None, "", "{}", "[1]", '{"cut": [']
    content = udf(count_read).asNondeterministic()("content").alias("content")
    parsed = with_json_members(
        make_df(spark, zip(texts), "content string").select(content), col("content")
    )
    schema = inference.infer_schema(parsed)
    assert (
        len(schema) == 8 and schema["sizes"].dataType.simpleString() == "array<double>"
    )
    assert read_count.value == len(texts)


def test_infers_nested_types_from_edge_case_values(spark):
    cases = [
        ("array<bigint>", '[""]', "[7]", "[null]", "[]", "null"),
        ("array<string>", '[" "]', "[7]"),
        (
            "array<bigint>",
            "[9223372036854775807, -9223372036854775808, 8999999999999999999, -0]",
        ),
        ("array<decimal(19,0)>", "[9223372036854775808]"),
        ("array<decimal(22,0)>", "[1]", "[-1234567890123456789012]"),
        ("array<double>", "[1]", "[-2e-30]", "[0.0012345678901234567]"),
        ("array<array<boolean>>", "[[true], []]"),
        ("struct<12:bigint,a,3]:double>", '{"12": 3, "": "4"}', '{"a,3]": 0.5}'),
        (
            'struct<a:string,b":bigint,c:string>',
            r'{"a": "\": 1, \"", "b\"": 2, "c": "\\"}',
        ),
        ("string", "[1]", '{"a": 1}'),
        ("double", "1", "9223372036854775808"),
    ]
    texts = [
        f'{{"{n:02d}": {value}}}'
        for n, (_, *values) in enumerate(cases)
        for value in values
    ]
    schema = inference.infer_schema(parse_json_objects(spark, texts * 2))
    assert [field.dataType.simpleString() for field in schema] == [
        case[0] for case in cases
    ]


def test_type_examples_do_not_grow_with_record_count(spark):
    records = [
        {
            "n": n,
            "title": f"post {n}",
            "owner": {"id": 10**18 + n, "name": f"user {n}", "at": [n - 9.5, 1e-9 * n]},
        }
        for n in range(50)
    ]
    assert (
        inference._build_type_examples(
            parse_json_objects(spark, map(json.dumps, records))
        ).count()
        == 3
    )


def test_read_applies_explicit_schema_and_preserves_corrupt_records(spark, tmp_path):
    files = {
        "0.json": '{"n": 1, "x": 2}',
        "1.json": '{"n": "x"}',
        "2.json": '{\n"n": 3',
        "3.json": "",
    }
    df = read_json_lake(spark, write_files(tmp_path, files), "n int").select(
        "n", f"{ORIGIN_COL}.unreadable"
    )
    assert_rows_equal(df, [(1, None), (None, None), (None, '{\n"n": 3'), (None, "")])


def test_exceeding_max_columns_raises_instead_of_truncating(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inference, "MAX_COLUMNS", 10)
    with pytest.raises(ValueError, match="declare a schema"):
        read_json_lake(spark, write_files(tmp_path, {"0.json": make_payload()}))


def test_empty_file_is_preserved_by_compaction_and_written_to_rejects(spark, tmp_path):
    files = {
        "0.json": make_payload(1),
        "with space/100% é.json": "",
        "with space/2.json": make_payload(2),
        "_SUCCESS": "",
    }
    lake = Lake(spark, write_files(tmp_path / "lake", files), LakeLayout.FILES)
    compacted = compact_lake(lake.read(), f"{tmp_path}/compacted").read()
    assert_rows_equal(
        compacted.select("modified_at", "content"),
        [(at("1970-01-02"), text) for text in set(files.values())],
    )

    rejects = FolderTable(spark, f"{tmp_path}/rejects")
    run_daily_batch(lake, KeyedTable(spark, f"{tmp_path}/table", ["id_index"]), rejects)
    assert_rows_equal(rejects.read().select("reason", "content"), [("corrupt", "")])
