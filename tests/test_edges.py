"""Edge cases of the operators on small rows built here."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakeward.functions.runs import TableId, run_partitions
from lakeward.functions.text import csv_fields
from lakeward.operators import checks as C
from lakeward.operators.profile import profile
from lakeward.operators.suggest import suggest, suggestion_catalog
from lakeward.plans.ingest import schema_rows
from lakeward.streaming.bronze import (bronze_rows, check_field_names, ddl_to_schema, merged_payload_schema,
                                         parse_payload)


def test_payload_parsing(spark):
    rows = [('{"a":1,"b":"x"}',), ('{"b":"y"}',), ('{"a":"oops","b":7,"c":1}',), ("{bad",), (None,), ("",),
            ('{"a":1} trailing',), ("[1]",)]
    df = spark.createDataFrame(rows, "data string")
    schema = ddl_to_schema(spark, "a BIGINT, b STRING")
    out = df.select("data", parse_payload(df, schema, corrupt_col="bad").alias("p")).collect()
    got = {r.data: (r.p.a, r.p.b, r.p.bad) for r in out}
    assert got['{"a":1,"b":"x"}'] == (1, "x", None)
    assert got['{"b":"y"}'] == (None, "y", None)
    assert got['{"a":"oops","b":7,"c":1}'] == (None, "7", '{"a":"oops","b":7,"c":1}')
    assert got["{bad"] == (None, None, "{bad")
    assert got[None] == (None, None, None)
    assert got[""] == (None, None, "")
    assert got['{"a":1} trailing'] == (None, None, '{"a":1} trailing')
    assert got["[1]"] == (None, None, "[1]")


def test_csv_lines(spark):
    lines = ['1,"a,b",', '2,"say ""hi""",5', "3,é", "4,x,1,extra", ",", ",b", '"",x']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = [r.f for r in df.select(csv_fields(F.col("line")).alias("f")).collect()]
    assert out == [["1", "a,b", None], ["2", 'say "hi"', "5"], ["3", "é"], ["4", "x", "1", "extra"],
                   [None, None], [None, "b"], [None, "x"]]


def test_date_field_collision(spark):
    with pytest.raises(ValueError, match="collide"):
        check_field_names(ddl_to_schema(spark, "Year STRING, a STRING"))


def test_odd_keys_survive_parse_profile_verify(spark):
    df = spark.createDataFrame([('{"a.b": "1", "P/S x": "q"}',), ('{"a.b": "2", "P/S x": "q"}',)], "data string")
    bronze = bronze_rows(df, ddl_to_schema(spark, "`a.b` STRING, `P/S x` STRING"), as_of=date(2021, 1, 1))
    assert bronze.columns == ["P/S x", "a.b", "year", "month", "day"]
    prof, hist = profile(bronze)
    sugg = suggest(prof, hist)
    result = C.verify(bronze, C.constraints_of(sugg)).collect()
    assert result and all(r.constraint_status == "Success" for r in result)
    assert {r.column for r in result} >= {"a.b", "P/S x"}


def test_empty_table_and_all_null_column(spark):
    empty = spark.createDataFrame([], "a string, b string")
    prof, hist = profile(empty)
    assert suggest(prof, hist).count() == 0
    nulls = spark.createDataFrame([(None, "x"), (None, "y")], "a string, b string")
    prof, hist = profile(nulls)
    row = prof.where("column = 'a'").collect()[0]
    assert (row.detected_type, row.completeness) == ("Unknown", 0.0)
    assert suggest(prof, hist).where("column = 'a'").count() == 0
    failed = C.verify(empty, [C.Constraint("a", "retain_completeness", bound=0.5)]).collect()
    assert failed[0].constraint_status == "Failure" and failed[0].metric is None


def test_histogram_limit_120_vs_121(spark):
    df = spark.createDataFrame([(str(k % 120), str(k % 121)) for k in range(242 * 4)], "a string, b string")
    prof, _ = profile(df)
    flags = {r.column: r.has_histogram for r in prof.collect()}
    assert flags == {"a": True, "b": False}


def test_suggestion_keys(spark):
    df = spark.createDataFrame([("v",), ("v",)], "a string")
    prof, hist = profile(df)
    cat = suggestion_catalog(suggest(prof, hist), TableId("t", "d", "x")).orderBy("suggestion_hash_key").collect()
    assert cat[0].suggestion_hash_key == "##t##d##x##a##1"
    assert cat[0].table_hash_key == "t-d-x"


def test_run_partitions():
    assert run_partitions(datetime(2022, 1, 5, 9, 7, 59)) == {
        "year": "2022", "month": "01", "day": "05", "hour": "09", "min": "07"}


def test_bound_rounds_down_exactly(spark):
    from lakeward.operators.suggest import floor2
    got = spark.range(1).select(floor2(F.lit(0.29)).alias("x"), floor2(F.lit(0.8899999)).alias("y")).collect()[0]
    assert (got.x, got.y) == (0.29, 0.88)


def test_schema_merge_over_all_records(spark):
    # Made-up payloads covering type merges.
    rows = [('{"n": 1, "f": 1, "s": "a", "o": {"k": 1}, "z": null, "m": 1}',),
            ('{"n": 2, "f": 2.5, "o": {"j": "x"}, "z": null, "m": "t", "extra": [1, 2]}',),
            ("not json",)]
    got = {r.field: r.data_type
           for r in schema_rows(spark, merged_payload_schema(spark.createDataFrame(rows, "data string"))).collect()}
    assert got == {"n": "BIGINT", "f": "DOUBLE", "s": "STRING", "o": "STRUCT<j: STRING, k: BIGINT>",
                   "z": "STRING", "m": "STRING", "extra": "ARRAY<BIGINT>"}


def test_read_payloads_dispatch(spark, tmp_path):
    import json
    from lakeward.sources.files import read_payloads
    csv_path = tmp_path / "feed.CSV"
    csv_path.write_text('id,name,n\n1,"a,b",\n2,"say ""hi""",5\n')
    txt_path = tmp_path / "feed.txt"
    txt_path.write_text('{"x": 1}\nfree text\n')
    rows = [json.loads(r.data) for r in read_payloads(spark, str(csv_path)).collect()]
    assert rows == [{"id": "1", "name": "a,b", "n": None}, {"id": "2", "name": 'say "hi"', "n": "5"}]
    assert [r.data for r in read_payloads(spark, str(txt_path)).collect()] == ['{"x": 1}', "free text"]
    empty = tmp_path / "empty.csv"
    empty.write_text("")
    assert read_payloads(spark, str(empty), "text").count() == 0


def test_required_metrics_deduplicated():
    k = C.Constraint("a", "complete")
    check = C.Check(constraints=(k, C.Constraint("a", "retain_completeness", bound=0.5), k))
    assert C.required_metrics([check]) == [("a", "Completeness")]


def test_publish_empty_source_gives_no_records(spark, tmp_path):
    from lakeward.plans.ingest import publish_lines
    empty = spark.createDataFrame([], "file_key string, line_no bigint, line string")
    out = publish_lines(empty, str(tmp_path / "records"))
    assert out.count() == 0


def test_publish_skips_header_and_blank_lines(spark, tmp_path):
    import json
    from lakeward.plans.ingest import publish_lines
    # Made-up source lines: a CSV file behind a byte-order mark with CRLF endings, and a text file.
    lines = [("in/a.CSV", 1, "﻿id,name\r"), ("in/a.CSV", 2, "1,x\r"), ("in/a.CSV", 3, "\r"),
             ("in/a.CSV", 4, "id,name"), ("in/a.CSV", 5, "2"), ("in/b.txt", 1, "free text"), ("in/b.txt", 2, "")]
    df = spark.createDataFrame(lines, "file_key string, line_no bigint, line string")
    out = {(r.file_key, r.line_no): r for r in publish_lines(df, str(tmp_path / "records")).collect()}
    assert sorted(out) == [("in/a.CSV", 2), ("in/a.CSV", 4), ("in/a.CSV", 5), ("in/b.txt", 1)]
    assert json.loads(bytes(out[("in/a.CSV", 2)].data)) == {"id": "1", "name": "x"}
    assert json.loads(bytes(out[("in/a.CSV", 4)].data)) == {"id": "id", "name": "name"}
    assert json.loads(bytes(out[("in/a.CSV", 5)].data)) == {"id": "2", "name": None}
    assert bytes(out[("in/b.txt", 1)].data) == b"free text"
    assert [out[k].batch_id for k in sorted(out)] == [0, 0, 0, 0]


def _raw_zone(spark, base, rows):
    from lakeward.sources.files import RAW_SCHEMA
    from lakeward.sources.sinks import write_raw
    from lakeward.streaming.runner import run_to_end
    src = f"{base}/src"
    spark.createDataFrame(rows, RAW_SCHEMA).write.mode("append").parquet(src)
    run_to_end(write_raw(spark.readStream.schema(RAW_SCHEMA).parquet(src), f"{base}/raw", f"{base}/raw-ckpt"))
    return f"{base}/raw"


def test_bronze_infers_once_and_keeps_schema_on_restart(spark, tmp_path):
    from lakeward.streaming.bronze import build_bronze
    from lakeward.streaming.runner import run_to_end
    base = str(tmp_path)
    # Made-up payloads of one feed; another feed's rows must not reach bronze.
    rows = [('{"b": "x", "a": "1"}', "f", 2021, 1, 1), ("{bad", "f", 2021, 1, 1), ('{"z": 1}', "g", 2021, 1, 1)]
    raw = _raw_zone(spark, base, rows)
    run_to_end(build_bronze(spark, raw, "f", f"{base}/bronze", f"{base}/ckpt", as_of=date(2021, 2, 3)))
    first = spark.read.parquet(f"{base}/bronze")
    assert first.columns == ["a", "b", "year", "month", "day"]
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(
        [("1", "x", 2021, 2, 3), (None, None, 2021, 2, 3)], key=repr)
    _raw_zone(spark, base, [('{"a": "2", "c": "new"}', "f", 2021, 1, 2)])
    run_to_end(build_bronze(spark, raw, "f", f"{base}/bronze", f"{base}/ckpt", as_of=date(2021, 2, 3)))
    again = spark.read.parquet(f"{base}/bronze")
    assert again.columns == ["a", "b", "year", "month", "day"]
    assert again.count() == 3


def test_bronze_rejects_date_named_payload_fields(spark, tmp_path):
    from lakeward.streaming.bronze import build_bronze
    base = str(tmp_path)
    raw = _raw_zone(spark, base, [('{"Year": "2020", "a": "1"}', "f", 2021, 1, 1)])
    with pytest.raises(ValueError, match="collide"):
        build_bronze(spark, raw, "f", f"{base}/bronze", f"{base}/ckpt")


def test_profile_refuses_coarse_sketches(spark):
    df = spark.createDataFrame([("a",)], "a string")
    with pytest.raises(ValueError, match="rsd"):
        profile(df, rsd=0.2)
