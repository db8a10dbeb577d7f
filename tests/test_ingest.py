import csv
import io

import pytest

from lakeward.plans import bronze as b
from lakeward.plans import ingest as i
from lakeward.operators.lines import DAILYCASES_HEADER
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (i.text_lines_to_payloads, i.TEXT_LINES_TO_PAYLOADS_SQL),
    (i.record_batches, i.RECORD_BATCHES_SQL),
    (i.raw_feed_scan, i.RAW_FEED_SCAN_SQL),
    (i.raw_partition_counts, i.RAW_PARTITION_COUNTS_SQL),
    (i.duplicate_payloads, i.DUPLICATE_PAYLOADS_SQL),
    (i.malformed_payload_share, i.MALFORMED_PAYLOAD_SHARE_SQL),
    (i.payload_field_coverage, i.PAYLOAD_FIELD_COVERAGE_SQL),
    (i.shard_record_counts, i.SHARD_RECORD_COUNTS_SQL),
    (i.quarantine_bad_payloads, i.QUARANTINE_BAD_PAYLOADS_SQL),
    (b.table_sizes, b.TABLE_SIZES_SQL),
    (b.hot_area_quality_by_day, b.HOT_AREA_QUALITY_BY_DAY_SQL),
    (b.report_lag_distribution, b.REPORT_LAG_DISTRIBUTION_SQL),
    (b.bronze_row_duplicates, b.BRONZE_ROW_DUPLICATES_SQL),
    (b.partition_metric_states, b.PARTITION_METRIC_STATES_SQL),
    (b.metric_state_merge, b.METRIC_STATE_MERGE_SQL),
    (b.daily_metric_accumulation, b.DAILY_METRIC_ACCUMULATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def _python_csv_rows(lines):
    """Brute-force CSV reading with the standard library, one line at a time."""
    out = []
    for key, no, line in lines:
        if not key.lower().endswith(".csv") or no == 1:
            continue
        if line.startswith("﻿"):
            line = line[1:]
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        fields = next(csv.reader(io.StringIO(line), delimiter=",", quotechar='"', doublequote=True,
                                 strict=False))
        fields = (fields + [None] * len(DAILYCASES_HEADER))[: len(DAILYCASES_HEADER)]
        out.append((key, no, *[f if f != "" else None for f in fields]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_rows_match_python_csv(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = [tuple(r) for r in spark.read.parquet(f"{root}/landing_files.parquet").collect()]
    got = rows_of_spark(i.csv_lines_to_rows(spark, root))
    want = _python_csv_rows(lines)
    assert len(got) == len(want)
    assert got == want


def test_publish_records_parse_back(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    import json
    rows = i.publish_file_records(spark, root).collect()
    by_key = {(r.file_key, r.line_no): r for r in rows}
    csv_rows = rows_of_spark(i.csv_lines_to_rows(spark, root))
    assert all(len(v) <= 500 for v in _batches(rows).values())
    for r in csv_rows:
        rec = by_key[(r[0], r[1])]
        assert json.loads(bytes(rec.data).decode("utf-8")) == dict(zip(DAILYCASES_HEADER, r[2:]))
    texts = {(r[0], r[1]) for r in rows_of_spark(i.text_lines_to_payloads(spark, root))}
    assert len(rows) == len(csv_rows) + len(texts)
    import uuid
    assert all(uuid.UUID(r.partition_key).version == 4 for r in rows)


def _batches(rows):
    out = {}
    for r in rows:
        out.setdefault((r.file_key, r.batch_id), []).append(r)
    return out


def test_stream_feed_counts_match_sql(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert_same(i.stream_feed_counts(spark, root), duck(root), i.STREAM_FEED_COUNTS_SQL)


def test_feed_counts_resume_without_double_counting(spark, data_dir, tmp_path):
    from lakeward.sources.streams import ENVELOPE_SCHEMA, read_records
    from lakeward.streaming import records as R
    from lakeward.streaming.runner import run_to_end
    from pyspark.sql import functions as F
    root = f"{data_dir}/sf0.01"
    recs = spark.read.parquet(f"{root}/stream_records.parquet").select(*ENVELOPE_SCHEMA.fieldNames())
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = recs.where(F.month("approximate_arrival_ts") <= 6)
    first.write.parquet(source, mode="append")
    run_to_end(R.count_payload_kinds(read_records(spark, source), out, ckpt))
    recs.subtract(first).write.parquet(source, mode="append")
    run_to_end(R.count_payload_kinds(read_records(spark, source), out, ckpt))
    run_to_end(R.count_payload_kinds(read_records(spark, source), out, ckpt))
    got = R.latest_snapshot(spark, out)
    assert_same(got, duck(root), i.STREAM_FEED_COUNTS_SQL)


def test_stream_parse_decodes_like_python(spark, data_dir):
    import json
    root = f"{data_dir}/sf0.01"
    got = {r.sequence_number: r for r in i.stream_payload_parse(spark, root).collect()}
    src = spark.read.parquet(f"{root}/stream_records.parquet").where("stream_name = 'dailycases-stream'").collect()
    assert len(got) == len(src)
    for rec in src:
        text = bytes(rec.data).decode("utf-8", "replace")
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        row = got[rec.sequence_number]
        for k in DAILYCASES_HEADER:
            if not isinstance(obj, dict):
                assert row[k] is None
            elif obj.get(k) is None:
                assert row[k] is None
            elif isinstance(obj[k], str):
                assert row[k] == obj[k]


def test_payload_schema_all_dailycases(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.field: r.data_type for r in i.payload_schema_all(spark, root, feed="dailycases").collect()}
    assert {k: v for k, v in got.items() if k != "null"} == {k: "STRING" for k in DAILYCASES_HEADER}
    assert got.get("null", "ARRAY<STRING>") == "ARRAY<STRING>"


def test_stream_parse_resumes_without_repeats(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from lakeward.sources.streams import ENVELOPE_SCHEMA, read_records
    from lakeward.streaming import records as R
    from lakeward.streaming.runner import run_to_end
    root = f"{data_dir}/odd"
    recs = spark.read.parquet(f"{root}/stream_records.parquet").select(*ENVELOPE_SCHEMA.fieldNames())
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        stream = read_records(spark, src).where(F.col("stream_name") == "dailycases-stream")
        parsed = R.parsed_records(stream, i.dailycases_schema(), ["sequence_number", "approximate_arrival_ts"])
        run_to_end(parsed.writeStream.format("parquet").option("checkpointLocation", ckpt).option("path", out)
                   .trigger(availableNow=True).start())

    half = recs.where(F.month("approximate_arrival_ts") <= 6)
    half.write.parquet(src)
    run()
    recs.subtract(half).write.mode("append").parquet(src)
    run()
    run()
    got = spark.read.parquet(out)
    want = recs.where(F.col("stream_name") == "dailycases-stream").count()
    assert got.count() == want
    assert got.select("sequence_number").distinct().count() == want
