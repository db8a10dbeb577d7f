"""Publishing real files, odd CSV headers, and payload schemas inferred from all records."""

import json

import pytest

from lakeward.operators.lines import payload_records
from lakeward.plans.ingest import publish_file
from lakeward.sources.files import read_csv, read_file_lines
from lakeward.sources.sinks import write_raw
from lakeward.sources.files import RAW_SCHEMA
from lakeward.streaming.bronze import build_bronze, merged_payload_schema
from lakeward.streaming.runner import run_to_end


def payloads(df):
    return [json.loads(bytes(r.data)) if bytes(r.data)[:1] == b"{" else bytes(r.data).decode()
            for r in df.orderBy("file_key", "line_no").collect()]


def test_files_publish_by_path_and_numbers_continue(spark, tmp_path):
    source, target = tmp_path / "incoming", str(tmp_path / "records")
    source.mkdir()
    long_field = "x" * 300_000
    (source / "a.csv").write_text(f'id,name\r\n1,"{long_field}"\r\n\r\n2,"a"b\r\n')
    (source / "b.txt").write_text("first\nsecond\rstill second\n")
    (source / "c.csv").write_text("")
    first = publish_file(spark, str(source / "a.csv"), target)
    assert payloads(first) == [{"id": "1", "name": long_field}, {"id": "2", "name": "ab"}]
    second = publish_file(spark, str(source / "b.txt"), target)
    assert payloads(second) == ["first", "second\rstill second"]
    assert publish_file(spark, str(source / "c.csv"), target).count() == 0
    numbers = [int(r[0]) for r in spark.read.parquet(target).select("sequence_number").collect()]
    assert sorted(numbers) == [1, 2, 3, 4]
    assert payloads(publish_file(spark, str(source), str(tmp_path / "all"))) == payloads(first) + payloads(second)


def test_line_numbers_across_file_blocks(spark, tmp_path):
    text = [f"line {i}" for i in range(2000)]
    (tmp_path / "long.txt").write_text("\n".join(text) + "\n")
    (tmp_path / "short.txt").write_text("only")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_file_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(r.file_key.rsplit("/", 1)[1], r.line_no): r.line for r in rows}
    assert got == {("long.txt", i + 1): t for i, t in enumerate(text)} | {("short.txt", 1): "only"}


@pytest.mark.parametrize("lines, want", [
    ([(1, "id,name,"), (2, "1,a,z")], {"id": "1", "name": "a", "_c2": "z"}),
    ([(1, "id,id"), (2, "1,2")], {"id_0": "1", "id_1": "2"}),
    ([(1, "id,id,id_0"), (2, "1,2,3")], {"id_0": "1", "id_1": "2", "id_0_2": "3"}),
    ([(2, "1,,3")], {"_c0": "1", "_c1": None, "_c2": "3"}),
    ([(1, ""), (2, "1,2")], {"_c0": "1", "_c1": "2"}),
    ([(1, "id,name"), (2, "1")], {"id": "1", "name": None}),
])
def test_odd_headers_lose_no_value(spark, lines, want):
    df = spark.createDataFrame([("f.csv", n, text) for n, text in lines], "file_key string, line_no long, line string")
    assert [json.loads(r.data) for r in payload_records(df).collect()] == [want]


def test_empty_csv_fields_stay_text_on_request(spark, tmp_path):
    (tmp_path / "f.csv").write_text('a,b\n,""\n')
    assert read_csv(spark, str(tmp_path / "f.csv")).na.fill("null").collect()[0].a == "null"
    assert tuple(read_csv(spark, str(tmp_path / "f.csv"), empty_as_null=False).collect()[0]) == ("", "")


def test_schema_keeps_keys_that_look_like_types(spark):
    rows = [('{"o": {"VOID": null, "OBJECT<": 1, "a`b": {"VARIANT": 1.5}}}',)]
    schema = merged_payload_schema(spark.createDataFrame(rows, "data string"))
    inner = schema["o"].dataType
    assert sorted(inner.fieldNames()) == ["OBJECT<", "VOID", "a`b"]
    assert inner["VOID"].dataType.simpleString() == "string"
    assert inner["a`b"].dataType["VARIANT"].dataType.simpleString() == "double"


def land(spark, base, rows):
    spark.createDataFrame([(text, "f", 2021, 1, 1) for text in rows], RAW_SCHEMA).write.mode("append").parquet(
        f"{base}/source")
    run_to_end(write_raw(spark.readStream.schema(RAW_SCHEMA).parquet(f"{base}/source"), f"{base}/raw",
                         f"{base}/landing"))


def build(spark, base):
    run_to_end(build_bronze(spark, f"{base}/raw", "f", f"{base}/bronze", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/bronze")


def test_bronze_keeps_fields_of_later_records_and_its_first_schema(spark, tmp_path):
    base = str(tmp_path)
    land(spark, base, ['{"a": 1}', '{"a": 2, "late": "x"}', "not json"])
    assert sorted((r.a, r.late) for r in build(spark, base).na.fill(0).na.fill("").collect()) == [
        (0, ""), (1, ""), (2, "x")]
    land(spark, base, ['{"a": 3, "newer": 1}'])
    table = build(spark, base)
    assert table.count() == 4 and "newer" not in table.columns


def test_keys_differing_only_in_case_are_refused(spark, tmp_path):
    land(spark, str(tmp_path), ['{"a": 1}', '{"A": 2}'])
    with pytest.raises(ValueError, match="differ only in case"):
        build(spark, str(tmp_path))
