import pytest

from lakeward.plans import history as h
from tests.oracle import assert_same, duck

CASES = [
    (h.latest_run_metrics, h.LATEST_RUN_METRICS_SQL),
    (h.latest_check_failures, h.LATEST_CHECK_FAILURES_SQL),
    (h.table_health_summary, h.TABLE_HEALTH_SUMMARY_SQL),
    (h.metric_change_between_runs, h.METRIC_CHANGE_BETWEEN_RUNS_SQL),
    (h.suggestion_drift, h.SUGGESTION_DRIFT_SQL),
    (h.completeness_trend, h.COMPLETENESS_TREND_SQL),
    (h.constraint_failure_rates, h.CONSTRAINT_FAILURE_RATES_SQL),
    (h.enabled_constraints_latest, h.ENABLED_CONSTRAINTS_LATEST_SQL),
    (h.run_results_history_read, h.RUN_RESULTS_HISTORY_READ_SQL),
    (h.metric_anomalies, h.METRIC_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_newest_run_ignores_padding(spark):
    # Made-up history rows: the newest run is written without zero padding.
    rows = [("Dataset", "*", "Size", 1.0, "t", "d", "x", "2021", "09", "16", "12", "30"),
            ("Dataset", "*", "Size", 2.0, "t", "d", "x", "2021", "10", "1", "0", "5"),
            ("Dataset", "*", "Size", 2.0, "t", "d", "x", "2021", "10", "1", "0", "5")]
    cols = "entity string, instance string, name string, value double, team string, dataset string, " \
           "`table` string, year string, month string, day string, hour string, min string"
    from lakeward.operators.history import latest_run_rows
    out = latest_run_rows(spark.createDataFrame(rows, cols)).collect()
    assert [r.value for r in out] == [2.0, 2.0]
