import pytest

from lakeward.plans import bronze as b
from lakeward.plans import ingest as i
from lakeward.plans import quality as q
from lakeward.plans.quality_sql import BRONZE_INTS, BRONZE_TEXT
from tests.oracle import duck

COLUMNS = BRONZE_TEXT + BRONZE_INTS


def _exact(con, scope=""):
    out = {}
    for c in COLUMNS:
        sql = f'SELECT {scope + ", " if scope else ""}count(DISTINCT "{c}") FROM bronze_cases'
        sql += f" GROUP BY {scope}" if scope else ""
        for r in con.execute(sql).fetchall():
            out[(c,) + tuple(r[:-1])] = r[-1]
    return out


def _within(estimate, exact):
    return estimate == 0 if exact == 0 else abs(estimate - exact) <= 0.15 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = _exact(duck(root))
    for r in q.approx_distinct_counts(spark, root).collect():
        assert _within(r.approx_distinct, exact[(r.column,)]), r
    prof = {r.column: r for r in q.column_profile(spark, root).collect()}
    for c, r in prof.items():
        assert _within(r.approx_distinct, exact[(c,)])
        assert r.has_histogram == (exact[(c,)] <= 120)


def test_sketch_merge_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duck(root)
    monthly = _exact(con, "year, month")
    whole = _exact(con)
    for r in b.approx_distinct_state_merge(spark, root).collect():
        exact = whole[(r.column,)] if r.year is None else monthly[(r.column, r.year, r.month)]
        assert _within(r.approx_distinct, exact), r


def test_quartiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{root}/bronze_cases.parquet").collect()
    import re
    pattern = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    for r in q.column_quartiles(spark, root).collect():
        values = []
        for row in rows:
            v = row[r.column]
            if v is None:
                continue
            if isinstance(v, str):
                if not pattern.fullmatch(v):
                    continue
                v = float(v)
            values.append(float(v))
        values.sort()
        n = len(values)
        for qv, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [k + 1 for k, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - qv * n) for k in ranks) <= 0.01 * n + 1, (r.column, qv)


def test_source_inventory_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    from lakeward.operators.lines import DAILYCASES_HEADER
    import csv
    import io
    lines = spark.read.parquet(f"{root}/landing_files.parquet").collect()
    want = {}
    for key, no, line in lines:
        is_csv = key.lower().endswith(".csv")
        clean = line[1:] if line.startswith("﻿") else line
        clean = clean[:-1] if clean.endswith("\r") else clean
        w = want.setdefault(key, ["csv" if is_csv else "text", 0, 0, 0, 0, 0, 0])
        w[1] += 1
        if clean == "":
            w[2] += 1
            continue
        if is_csv and clean == ",".join(DAILYCASES_HEADER):
            w[3] += 1
        if is_csv and no != 1:
            width = len(next(csv.reader(io.StringIO(clean), strict=False)))
            w[4] += width < 16
            w[5] += width > 16
        w[6] += not (is_csv and no == 1)
    got = {r.file_key: [r.format, r.lines, r.blank, r.header_lines, r.short_rows, r.long_rows, r.records]
           for r in i.source_file_inventory(spark, root).collect()}
    assert got == want
