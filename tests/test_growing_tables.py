"""Summaries carried over a growing table, and bronze loads that measure and keep what they write."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakeward.functions.runs import TableId
from lakeward.operators import states
from lakeward.plans.quality import measured_load
from lakeward.sources.files import RAW_SCHEMA
from lakeward.sources.sinks import write_raw
from lakeward.streaming.bronze import build_bronze, ddl_to_schema
from lakeward.streaming.runner import run_to_end

DAY = ["year", "month", "day"]


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(1)
    values = [None, "", "n/a", "1e2", "-3"]
    return [(rng.choice(values) if rng.random() < 0.3 else str(int(rng.lognormvariate(5, 2))), f"k{rng.randrange(900)}", None, 2021, 1, d)
            for d in (1, 2, 3, 5) for _ in range(3000 if d > 1 else 2)] + [(None, None, None, 2020, 12, 31)]


def _table(spark, rows):
    return spark.createDataFrame(rows, "v string, k string, empty string, year int, month int, day int")


def test_quartiles_of_a_growing_table(spark, tmp_path, readings):
    root = str(tmp_path / "sketches")
    early = [r for r in readings if r[3:] < (2021, 1, 3)]
    assert states.growing_quartiles(_table(spark, early), root, DAY, ["v", "empty"]).count() == 6
    rows = states.growing_quartiles(_table(spark, readings), root, DAY, ["v", "empty"]).collect()
    assert len(rows) == 10
    for r in rows:
        seen = sorted(float(x[0]) for x in readings if x[3:] <= (r.year, r.month, r.day) and x[0] not in (None, "", "n/a")) if r.column == "v" else []
        assert r.readings == len(seen)
        for q, value in ((0.25, r.q1), (0.5, r["median"]), (0.75, r.q3)):
            if not seen:
                assert value is None
                continue
            assert value in seen
            assert sum(x < value for x in seen) <= (q + 0.01) * len(seen) and sum(x <= value for x in seen) >= (q - 0.01) * len(seen)


def test_returning_keys(spark, tmp_path, readings):
    root = str(tmp_path / "keys")
    states.returning_keys(_table(spark, readings[:4000]), root, DAY, F.col("k"))
    early = {r[3:] for r in readings[:4000]}
    rest = [r for r in readings if r[3:] > max(early)]
    found = states.returning_keys(_table(spark, readings[:4000] + rest), root, DAY, F.col("k")).collect()
    seen = set()
    for r in sorted(found, key=lambda r: tuple(r[:3])):
        today = {x[1] for x in readings[:4000] + rest if x[3:] == tuple(r[:3])} - {None}
        assert (r.keys, r.new_keys, r.returning_keys) == (len(today), len(today - seen), len(today & seen))
        seen |= today


def test_frequent_values(spark):
    rng = random.Random(4)
    rows = [(str(rng.randrange(10**6)), "" if i % 90 == 0 else f"x{i}", None, 2021, 1, i % 28 + 1) for i in range(30_000)]
    rows += [("hot", None, None, 2021, 2, i % 28 + 1) for i in range(400)]
    found = {(r.column, r.value): r.approx_count for r in states.merge_frequent(states.frequent_states(_table(spark, rows), DAY), 0.01).collect()}
    n = len(rows)
    for i, column in enumerate(["v", "k", "empty", *DAY]):
        counts = {}
        for r in rows:
            counts[r[i]] = counts.get(r[i], 0) + 1
        listed = {v: c for (name, v), c in found.items() if name == column}
        for value, count in counts.items():
            if value is not None and count > 0.01 * n:
                assert str(value) in listed
            if str(value) in listed and value is not None:
                assert count >= 0.005 * n and abs(listed.pop(str(value)) - count) <= 0.001 * n
        assert not listed
    assert states.merge_frequent(states.frequent_states(_table(spark, []), DAY), 0.01).collect() == []


def _deliver(spark, base, payloads):
    spark.createDataFrame([(p, "f", 2021, 1, 1) for p in payloads], RAW_SCHEMA).write.mode("append").parquet(f"{base}/source")
    run_to_end(write_raw(spark.readStream.schema(RAW_SCHEMA).parquet(f"{base}/source"), f"{base}/raw", f"{base}/raw-checkpoint"))


def test_later_fields_are_kept(spark, tmp_path):
    base = str(tmp_path)
    payloads = ['{"a": "x", "n": 1}', '{"a": {"b": [1, null]}, "n": "2", "N": 3, "é\\"": {"c": 1.10}}', '{"n": 1.5, "z": null}', '{"n": true, "n": 1, "new": "t"}', "broken", "[1]", '{}', '{"null": ["y"]}']
    _deliver(spark, base, payloads)
    schema = ddl_to_schema(spark, "a STRING, n BIGINT")
    run_to_end(build_bronze(spark, f"{base}/raw", "f", f"{base}/bronze", f"{base}/checkpoint", schema, date(2021, 5, 6), later_fields="rest"))
    table = spark.read.parquet(f"{base}/bronze")
    assert table.columns == ["a", "n", "rest", *DAY]
    found = sorted(((r.a, r.n, r.rest and json.loads(r.rest)) for r in table.collect()), key=repr)
    assert found == sorted([("x", 1, None), ('{"b":[1,null]}', None, {"n": "2", "N": 3, 'é"': {"c": 1.1}}), (None, None, {"n": 1.5}),
                            (None, 1, {"new": "t"}), (None, None, None), (None, None, None), (None, None, None), (None, None, {"null": ["y"]})], key=repr)
    with pytest.raises(ValueError, match="field named a"):
        build_bronze(spark, f"{base}/raw", "f", f"{base}/other", f"{base}/other-checkpoint", schema, later_fields="a")


def test_loads_are_measured_while_written(spark, tmp_path):
    base, schema = str(tmp_path), ddl_to_schema(spark, "a STRING, b STRING")

    def load(month):
        query = build_bronze(spark, f"{base}/raw", "f", f"{base}/bronze", f"{base}/checkpoint", schema, date(2021, month, 1), maxFilesPerTrigger=1)
        measured_load(query, TableId("t", "d", "x"), base, datetime(2021, month, 1))
        rows = spark.read.parquet(f"{base}/constraints-analysis-results").select("month", "entity", "instance", "name", "value")
        return sorted(map(tuple, rows.collect()))

    _deliver(spark, base, ['{"a": "", "b": "1"}', '{"a": "x"}'])
    _deliver(spark, base, ["broken", '{"a": "x"}'])
    first = load(1)
    assert first == [(1, "Column", "a", "Completeness", 0.75), (1, "Column", "b", "Completeness", 0.25), (1, "Dataset", "*", "Size", 4.0)]
    assert load(2) == first
    _deliver(spark, base, ['{"b": "1"}'])
    assert load(3) == first + [(3, "Column", "a", "Completeness", 0.0), (3, "Column", "b", "Completeness", 1.0), (3, "Dataset", "*", "Size", 1.0)]
