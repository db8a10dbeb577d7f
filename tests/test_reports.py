"""Case reports followed through ingest dates."""

import pytest
from pyspark.sql import functions as F

from lakeward.operators.lines import DAILYCASES_HEADER
from lakeward.plans import bronze, reports
from tests.oracle import assert_same, duck, rows_of_spark


def _table(spark, rows):
    """Rows made up for these tests: ingest day, area, report date, update time, confirmed count."""
    full = [(*[dict(area_code=a, report_date=r, updated_at=u, confirmed=c).get(name) for name in DAILYCASES_HEADER], 2021, 3, d) for d, a, r, u, c in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in DAILYCASES_HEADER) + ", year int, month int, day int")


ROWS = [
    (1, "a", "2021-03-01", "2021-03-01 10:00:00", "5"),
    (1, "a", "2021-03-01", "2021-03-01 10:00:00", "5"),
    (2, "a", "2021-03-01", "2021-03-01 10:00:00", "5"),     # replay
    (3, "a", "2021-03-01", "01/03/2021 10:00", "5"),        # other text, same values
    (4, "a", "2021-03-01", "2021-03-02 10:00:00", "6"),     # correction
    (5, "a", "2021-03-01", "2021-02-01 10:00:00", "1"),     # older content that arrives late
    (5, "b", "2021-03-04", None, None),                     # nothing but nulls
    (6, " ", "2021-03-04", None, "1"), (6, "b", "2021-02-30", None, "1"), (6, None, None, None, None),
]


def test_versions_restore_every_past_state(spark):
    df = _table(spark, ROWS)
    versions = reports.report_versions(df).cache()
    assert sorted((r.area_code, r.valid_from.day, r.valid_to and r.valid_to.day) for r in versions.collect()) == [("a", 1, 4), ("a", 4, None), ("b", 5, None)]
    for day in range(1, 7):
        date = F.make_date(F.lit(2021), F.lit(3), F.lit(day))
        state = versions.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))
        assert rows_of_spark(state.drop("valid_from", "valid_to")) == rows_of_spark(bronze.newest_reports(df.where(F.col("day") <= day)))


def test_newest_versions_are_the_current_reports(spark, sf0001):
    newest = reports.case_report_history(spark, sf0001).where("valid_to is null").drop("valid_from", "valid_to")
    assert rows_of_spark(newest) == rows_of_spark(bronze.current_case_reports(spark, sf0001))


def test_arrivals_tell_new_changed_and_repeated_reports_apart(spark):
    found = {r.day: tuple(r)[3:] for r in reports.report_arrivals(_table(spark, ROWS)).collect()}
    assert found == {1: (2, 1, 1, 0, 0), 2: (1, 1, 0, 0, 1), 3: (1, 1, 0, 1, 0), 4: (1, 1, 0, 1, 0), 5: (2, 2, 1, 1, 0), 6: (3, 0, 0, 0, 0)}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_arrivals_match_reference_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(reports.new_reports_by_day(spark, root), duck(root), reports.NEW_REPORTS_BY_DAY_SQL)


def test_empty_table(spark):
    empty = _table(spark, ROWS).limit(0)
    assert reports.report_versions(empty).collect() == reports.report_arrivals(empty).collect() == []
