"""Jobs that run again and again over a growing lake: arriving files, daily runs, all feeds, retried results."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakeward.functions.runs import TableId
from lakeward.plans import quality
from lakeward.plans.daily import daily_lake_run, run_days
from lakeward.plans.ingest import DAILYCASES_STREAM, feed_columns, publish_arriving_files, stream_feed_counts
from lakeward.operators.checks import Constraint
from lakeward.sources.files import RAW_SCHEMA, read_raw
from lakeward.sources.sinks import write_once, write_raw
from lakeward.sources.streams import ENVELOPE_SCHEMA, read_records
from lakeward.streaming.bronze import ddl_to_schema
from lakeward.streaming.runner import run_to_end


def test_arriving_files_are_published_once(spark, tmp_path):
    source, args = tmp_path / "in box", (str(tmp_path / "in box"), str(tmp_path / "records"), str(tmp_path / "checkpoint"))
    (source / "x y").mkdir(parents=True)
    (source / "x y" / "a+%20[1].csv").write_text('id,name\r\n1,"x\r2"\r\n')
    first = publish_arriving_files(spark, *args).collect()
    assert [(r.file_key, json.loads(r.data)) for r in first] == [("x y/a+%20[1].csv", {"id": "1", "name": "x\r2"})]
    for name, text in (("b.txt", "one\ntwo\none\n"), ("empty.csv", ""), ("é {}.txt", "three"), ("header.csv", "a,b\n")):
        (source / name).write_text(text)
    second = publish_arriving_files(spark, *args, files_per_batch=1).collect()
    assert sorted((r.file_key, bytes(r.data).decode()) for r in second) == [("b.txt", "one"), ("b.txt", "one"), ("b.txt", "two"), ("é {}.txt", "three")]
    assert publish_arriving_files(spark, *args).count() == 0
    stored = spark.read.parquet(args[1]).collect()
    assert len(stored) == len({r.sequence_number for r in stored}) == 5
    assert min(r.sequence_number for r in second) > max(r.sequence_number for r in first)


def test_a_batch_is_written_whole_or_not_at_all(spark, tmp_path):
    target = str(tmp_path / "part")
    with pytest.raises(Exception):
        write_once(spark.range(10).select(F.raise_error(F.lit("stopped")).alias("x")), target)
    assert not (tmp_path / "part").exists()
    write_once(spark.range(3), target)
    write_once(spark.range(9), target)
    assert spark.read.parquet(target).count() == 3


def _records(rows):
    return [(str(n), "shard", "key", payload.encode(), "cases", arrived) for n, (payload, arrived) in enumerate(rows)]


def test_daily_runs_handle_each_day_once(spark, tmp_path):
    source, root = str(tmp_path / "records"), str(tmp_path / "lake")
    constraints = [Constraint("a", "complete"), Constraint("b", "complete")]
    keyed = spark.createDataFrame([(0, "k0"), (1, "k1"), (1, "k2")], "idx int, suggestion_hash_key string")

    def deliver(rows):
        spark.createDataFrame(_records(rows), ENVELOPE_SCHEMA).write.mode("append").parquet(source)

    def run():
        ledger = run_days(read_records(spark, source), root, "cases", "cases", ddl_to_schema(spark, "a STRING, b STRING"), TableId("t", "d", "x"), constraints, keyed)
        return sorted(tuple(r) for r in ledger.collect())

    early, late = datetime(2021, 3, 1, 23, 59, 59), datetime(2021, 3, 2)
    deliver([('{"a": "1", "b": "2"}', early), ('{"a": "1", "b": "2"}', early), ('{"a": "1"}', late), ("broken", late)])
    first = run()
    assert first == [(date(2021, 3, 1), 2, 2, 3, 0, "Success", 0), (date(2021, 3, 2), 2, 1, 3, 3, "Error", 0)]
    files = lambda: sorted(p.relative_to(root) for p in (tmp_path / "lake").rglob("*.parquet"))
    before = files()
    assert run() == first and files() == before
    deliver([("[]", early), ('{"a": "1", "b": "2"}', datetime(2021, 3, 4, 12))])
    assert run() == [(date(2021, 3, 1), 3, 2, 3, 3, "Error", 1), first[1], (date(2021, 3, 4), 1, 1, 3, 0, "Success", 0)]
    results = spark.read.parquet(f"{root}/results/constraints-verification-results")
    assert results.count() == 2 * 4
    assert {(r.day, r.min) for r in results.select("day", "min").collect()} == {(1, 0), (1, 1), (2, 0), (4, 0)}


def _lake_of_folders(spark, root):
    """Two made-up records, each in a file of its own in the folder of the record table."""
    rows = [('{"area_code": "A"}', datetime(2021, 3, 1, 12)), ('{"area_code": null}', datetime(2021, 3, 2, 12))]
    records = spark.createDataFrame(_records(rows), ENVELOPE_SCHEMA).withColumn("stream_name", F.lit(DAILYCASES_STREAM))
    records.repartitionByRange(2, "sequence_number").write.parquet(f"{root}/stream_records.parquet")


def test_daily_run_reads_a_record_table_of_several_files(spark, tmp_path):
    _lake_of_folders(spark, tmp_path)
    run = dict(team="epi", dataset="surveillance", table="dailycases", year="2021", month="01", day="01", hour="00", min="00")
    stored = {"suggestion_hash_key": "k", "constraint_code": '.isComplete("area_code")', "enable": "Y"} | run
    spark.createDataFrame([stored]).write.parquet(f"{tmp_path}/suggestion_history.parquet")
    assert sorted(tuple(r) for r in daily_lake_run(spark, str(tmp_path)).collect()) == [
        (date(2021, 3, 1), 1, 1, 1, 0, "Success"), (date(2021, 3, 2), 1, 1, 1, 1, "Error")]


def test_feed_counts_read_a_record_table_of_several_files(spark, tmp_path):
    _lake_of_folders(spark, tmp_path)
    assert sorted(tuple(r) for r in stream_feed_counts(spark, str(tmp_path)).collect()) == [
        (DAILYCASES_STREAM, date(2021, 3, day), 1, 1, 0, 0) for day in (1, 2)]


def _raw_zone(spark, base, rows):
    spark.createDataFrame([(data, feed, 2021, 1, 1) for feed, data in rows], RAW_SCHEMA).write.mode("append").parquet(f"{base}/source")
    run_to_end(write_raw(spark.readStream.schema(RAW_SCHEMA).parquet(f"{base}/source"), f"{base}/raw", f"{base}/raw-checkpoint"))


def test_every_feed_gets_its_own_table(spark, tmp_path):
    base = str(tmp_path)
    rows = [("a", '{"x": 1, "y": "1"}'), ("a", '{"x": 1.5, "z": {"k": [1]}}'), ("a", "text"), ("b", '{"x": true, "x": false, "n": null}'), ("notes", "text")]
    _raw_zone(spark, base, rows)
    build = lambda: {tuple(r) for r in feed_columns(spark, f"{base}/raw", f"{base}/bronze", f"{base}/checkpoints", date(2021, 5, 6)).collect()}
    first = {("a", "x", "DOUBLE", 3, 2), ("a", "y", "STRING", 3, 1), ("a", "z", "STRUCT<k: ARRAY<BIGINT>>", 3, 1), ("b", "x", "BOOLEAN", 1, 1), ("b", "n", "STRING", 1, 0)}
    assert build() == first and build() == first
    assert [r.x for r in spark.read.parquet(f"{base}/bronze/b").collect()] == [False]
    # The first run's schema stays; a feed whose fields clash with the date fails without holding up the others.
    _raw_zone(spark, base, [("a", '{"x": 2, "new": 1}'), ("bad", '{"Year": 1}'), ("notes", '{"k": 1}')])
    with pytest.raises(ExceptionGroup, match="bad"):
        build()
    assert spark.read.parquet(f"{base}/bronze/a").count() == 4 and "new" not in spark.read.parquet(f"{base}/bronze/a").columns
    assert spark.read.parquet(f"{base}/bronze/notes").count() == 2
    assert read_raw(spark, f"{base}/raw").count() == 8


def test_a_stopped_quality_run_is_completed(spark, tmp_path, monkeypatch):
    table = spark.createDataFrame([(str(i % 3), i) for i in range(30)], "a string, b int")
    write, run = quality.write_results, lambda second: quality.run_quality(table, TableId("t", "d", "x"), str(tmp_path), datetime(2022, 1, 1, 6, 30, second))

    def stop_after(writes):
        def limited(*args):
            nonlocal writes
            if not writes:
                raise InterruptedError
            writes -= 1
            write(*args)
        monkeypatch.setattr(quality, "write_results", limited)
        with pytest.raises(InterruptedError):
            run(5)

    stop_after(1)
    stop_after(2)
    monkeypatch.setattr(quality, "write_results", write)
    run(5)
    once = {tuple(r) for r in quality.stored_run_sizes(spark, str(tmp_path)).collect()}
    run(5)
    assert {tuple(r) for r in quality.stored_run_sizes(spark, str(tmp_path)).collect()} == once and len(once) == 3
    run(40)
    both = {tuple(r) for r in quality.stored_run_sizes(spark, str(tmp_path)).collect()}
    assert both == once | {(t.replace(":05", ":40"), kind, n) for t, kind, n in once}
