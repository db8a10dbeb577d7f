"""Stored constraints by date, over time and by row; several checks; totals carried between runs; typed reports."""

import re
from datetime import date, datetime

import pytest

from lakeward.functions.runs import TableId
from lakeward.operators import checks as C
from lakeward.plans import bronze as b
from lakeward.plans import quality as q


def stored(r):
    return r.suggestion_hash_key, r.constraint_code


def test_stored_checks_by_date_and_over_time(spark, odd):
    whole = {stored(r): r for r in q.quality_run_with_stored_checks(spark, odd).collect()}
    growing = q.verify_growing_table(spark, odd).collect()
    last = max((r.year, r.month, r.day) for r in growing)
    at_last = {stored(r): r for r in growing if (r.year, r.month, r.day) == last}
    assert at_last.keys() == whole.keys()
    rows = q.bronze(spark, odd).count()
    for key, r in at_last.items():
        assert (r.metric, r.constraint_status, r.rows_to_date) == (
            pytest.approx(whole[key].metric), whole[key].constraint_status, rows)
    by_date = q.stored_checks_by_partition(spark, odd).collect()
    assert len(by_date) == len(growing)
    first = min((r.year, r.month, r.day) for r in growing)
    assert ({stored(r): r.metric for r in by_date if (r.year, r.month, r.day) == first}
            == {stored(r): r.metric for r in growing if (r.year, r.month, r.day) == first})
    broken = {k for r in q.rows_breaking_constraints(spark, odd).collect() for k in r.broken}
    assert broken == {r.suggestion_hash_key for r in whole.values() if r.metric is not None and r.metric < 1
                      and not re.match(r"\\.hasCompleteness|.*_ >=", r.constraint_code, re.S)}


def test_totals_continue_without_earlier_dates(spark, tmp_path):
    def table(*rows):
        return spark.createDataFrame(rows, "a string, year int, month int, day int")

    first, later = [("x", 2021, 1, 31), (None, 2021, 2, 1)], [("y", 2021, 2, 2), ("z", 2022, 1, 1)]
    b.carry_completeness(table(*first), str(tmp_path / "t")).count()
    b.carry_completeness(table(*later), str(tmp_path / "t")).count()
    got = b.carry_completeness(table(*later), str(tmp_path / "t")).where("column = 'a'").orderBy("year", "month", "day")
    assert [(r.rows_to_date, r.non_null_to_date) for r in got.collect()] == [(1, 1), (2, 1), (3, 2), (4, 3)]


def test_each_check_has_its_own_status(spark):
    df = spark.createDataFrame([("1", None), ("2", "x")], "a string, b string")
    good, bad = C.Constraint("a", "complete"), C.Constraint("b", "complete")
    rows = C.verify_checks(df, [C.Check("Error", "one", (good,)), C.Check("Warning", "two", (good, bad)),
                                C.Check("Error", "none")]).collect()
    assert sorted((r.check, r.column, r.check_status, r.metric) for r in rows) == [
        ("one", "a", "Success", 1.0), ("two", "a", "Warning", 1.0), ("two", "b", "Warning", 0.5)]
    assert C.verify_checks(df, []).count() == 0


def test_table_checked_by_location_with_chosen_rules(spark, tmp_path):
    spark.createDataFrame([(1, datetime(2021, 1, 1), None), (2, None, "a")], "n int, t timestamp, s string"
                          ).write.parquet(str(tmp_path / "in"))
    out, run = str(tmp_path / "out"), datetime(2022, 3, 4, 5, 6)
    rows = q.check_table(spark, str(tmp_path / "in"), TableId("a", "b", "c"), out, run, rules=("complete",)).collect()
    assert [(r.constraint_status, r.month, r.min) for r in rows] == [("Success", "03", "06")]
    as_text = q.check_table_as_text(spark, str(tmp_path / "in"), TableId("a", "b", "c"), out, run).collect()
    assert ("n", "retain_type", "Integral") in {(r.column, r.rule, r.data_type) for r in as_text}
    assert {r.check_status for r in as_text} == {"Success"}


def test_newest_report_wins(spark):
    names = ["area_code", "report_date", "updated_at", "confirmed", "lat", "note"]
    rows = [("A", "2021-01-02", "2021-01-02 10:00:00", "5", "1.5", "old"),
            ("A", "2021-01-02", "02/01/2021 11:30", "-7", "n/a", "new"),
            ("A", "2021-01-02", "soon", "9", "2", "undated"),
            ("B", "2021-02-30", "2021-01-02 10:00:00", "5", "1", "no such day"),
            (" ", "2021-01-02", "2021-01-02 10:00:00", "5", "1", "no area"),
            ("C", "2021-01-03", None, "1,204", None, "b"), ("C", "2021-01-03", None, None, None, "a")]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    for c in set(b.DAILYCASES_HEADER) - set(names):
        df = df.selectExpr("*", f"cast(null as string) as {c}")
    got = {r.area_code: r for r in b.newest_reports(df).collect()}
    assert got.keys() == {"A", "C"}
    assert (got["A"].report_date, got["A"].updated_at, got["A"].confirmed, got["A"].lat, got["A"].note) == (
        date(2021, 1, 2), datetime(2021, 1, 2, 11, 30), -7, None, "new")
    assert (got["C"].confirmed, got["C"].note) == (None, "b")
