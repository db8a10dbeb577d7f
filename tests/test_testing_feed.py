"""The testing feed parsed under its typed schema, checked against a plain-Python model of JSON typing."""

import json
from datetime import date

import pytest

from lakeward.plans import ingest as i
from lakeward.streaming.bronze import bronze_rows, ddl_to_schema

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _fit(value, kind):
    """(parsed value, fits) of one JSON value under a column kind."""
    if value is None:
        return None, True
    if kind == "string":
        return (value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))), True
    if kind == "bigint":
        ok = isinstance(value, int) and not isinstance(value, bool) and INT64[0] <= value <= INT64[1]
        return (value if ok else None), ok
    if kind == "double":
        ok = isinstance(value, (int, float)) and not isinstance(value, bool)
        return (float(value) if ok else None), ok
    if kind == "boolean":
        ok = isinstance(value, bool)
        return (value if ok else None), ok
    if kind == "meta":
        if not isinstance(value, dict):
            return None, False
        batch, ok1 = _fit(value.get("batch"), "bigint")
        device, ok2 = _fit(value.get("device"), "string")
        return (batch, device), ok1 and ok2
    raise ValueError(kind)


FIELDS = [("area_code", "string"), ("lab_id", "string"), ("meta", "meta"), ("pending", "bigint"),
          ("positive", "bigint"), ("rate", "double"), ("retest", "boolean"), ("sample_date", "string")]


def _model(text, tests_kind):
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return None
    out, fits = [], True
    for name, kind in FIELDS + [("tests", tests_kind)]:
        v, ok = _fit(obj.get(name), kind)
        out.append(v)
        fits = fits and ok
    return out, fits


def _row(r, names):
    vals = []
    for n in names:
        v = r[n]
        vals.append((v.batch, v.device) if n == "meta" and v is not None else v)
    return vals


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keep_corrupt_matches_model(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = i.parse_payloads_keep_corrupt(spark, root).collect()
    raw = spark.read.parquet(f"{root}/raw_zone.parquet").where("feed = 'testing'").collect()
    assert len(got) == len(raw)
    names = [n for n, _ in FIELDS] + ["tests"]
    want = []
    for r in raw:
        m = _model(r.data, "bigint")
        if m is None:
            want.append(([None] * len(names), r.data if r.data is not None else None))
        else:
            want.append((m[0], None if m[1] else r.data))
    key = repr
    got_rows = sorted(((_row(r, names), r.corrupt_record) for r in got), key=key)
    assert got_rows == sorted(want, key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_testing_bronze_matches_model(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    raw = spark.read.parquet(f"{root}/raw_zone.parquet").where("feed = 'testing'")
    out = bronze_rows(raw, ddl_to_schema(spark, i.TESTING_BRONZE_SCHEMA), as_of=date(2021, 12, 31))
    names = [n for n, _ in FIELDS] + ["tests"]
    assert out.columns == names + ["year", "month", "day"]
    want = []
    for r in raw.collect():
        m = _model(r.data, "string")
        want.append(m[0] if m is not None else [None] * len(names))
    got = sorted((_row(r, names) for r in out.collect()), key=repr)
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_to_json_round_trip(spark, data_dir, folder):
    from pyspark.sql import functions as F

    from lakeward.plans.bronze import rows_to_json_payloads
    root = f"{data_dir}/{folder}"
    table = spark.read.parquet(f"{root}/bronze_cases.parquet")
    payloads = rows_to_json_payloads(spark, root)
    back = payloads.select(F.from_json("data", table.schema).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)
    first = json.loads(payloads.first().data)
    assert list(first) == table.columns
