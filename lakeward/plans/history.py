"""Jobs over the three result histories: newest runs, failures, trends and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.runs import IDENTITY_COLUMNS, RUN_COLUMNS, run_number
from lakeward.operators import history
from lakeward.session import lake_table, work_dir
from lakeward.sources.files import read_results, RESULT_FOLDERS
from lakeward.sources.sinks import append_partitioned

# Run number of a history row, parts compared as integers (DuckDB dialect).
_RUN_NO = ("(CAST(year AS BIGINT) * 100000000 + CAST(month AS BIGINT) * 1000000"
           " + CAST(day AS BIGINT) * 10000 + CAST(hour AS BIGINT) * 100 + CAST(\"min\" AS BIGINT))")
_RUN_TIME = ("make_timestamp(CAST(run_no // 100000000 AS BIGINT), CAST(run_no // 1000000 % 100 AS BIGINT),"
             " CAST(run_no // 10000 % 100 AS BIGINT), CAST(run_no // 100 % 100 AS BIGINT),"
             " CAST(run_no % 100 AS BIGINT), 0.0)")


def latest_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every metric row of each table identity's newest quality run."""
    return history.latest_run_rows(lake_table(spark, root, "metric_history"))


LATEST_RUN_METRICS_SQL = f"""
WITH r AS (SELECT *, {_RUN_NO} AS run_no FROM metric_history),
n AS (SELECT team, dataset, "table", max(run_no) AS run_no FROM r GROUP BY ALL)
SELECT entity, instance, name, value, team, dataset, "table", year, month, day, hour, "min"
FROM r JOIN n USING (team, dataset, "table", run_no)
"""


def latest_check_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed constraints of each identity's newest verification run, with their row counts."""
    return history.latest_check_failures(lake_table(spark, root, "check_history"))


LATEST_CHECK_FAILURES_SQL = f"""
WITH r AS (SELECT *, {_RUN_NO} AS run_no FROM check_history),
n AS (SELECT team, dataset, "table", max(run_no) AS run_no FROM r GROUP BY ALL)
SELECT team, dataset, "table", {_RUN_TIME} AS run_time, "constraint", constraint_message, count(*) AS "rows"
FROM r JOIN n USING (team, dataset, "table", run_no)
WHERE constraint_status = 'Failure'
GROUP BY team, dataset, "table", run_no, "constraint", constraint_message
"""


def table_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per identity: last check time, constraints and failures then, status, size, run count."""
    return history.table_health_summary(lake_table(spark, root, "check_history"),
                                        lake_table(spark, root, "metric_history"))


TABLE_HEALTH_SUMMARY_SQL = f"""
WITH r AS (SELECT *, {_RUN_NO} AS run_no FROM check_history),
per_run AS (
  SELECT team, dataset, "table", run_no, count(*) AS constraints,
         count(*) FILTER (WHERE constraint_status = 'Failure') AS failures,
         bool_or(check_status = 'Error') AS has_error
  FROM r GROUP BY ALL),
ident AS (SELECT team, dataset, "table", max(run_no) AS run_no, count(*) AS runs FROM per_run GROUP BY ALL),
sizes AS (
  SELECT team, dataset, "table", {_RUN_NO} AS run_no, max(value) AS size
  FROM metric_history WHERE entity = 'Dataset' AND name = 'Size' GROUP BY ALL)
SELECT p.team, p.dataset, p."table", {_RUN_TIME.replace('run_no', 'p.run_no')} AS last_run,
       p.constraints, p.failures, CASE WHEN p.has_error THEN 'Error' ELSE 'Success' END AS status,
       s.size, i.runs
FROM per_run p JOIN ident i USING (team, dataset, "table", run_no)
LEFT JOIN sizes s USING (team, dataset, "table", run_no)
"""


def metric_change_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each metric of an identity's newest run beside its value in the run before."""
    return history.metric_change_between_runs(lake_table(spark, root, "metric_history"))


METRIC_CHANGE_BETWEEN_RUNS_SQL = f"""
WITH r AS (SELECT team, dataset, "table", entity, instance, name, {_RUN_NO} AS run_no, max(value) AS value
           FROM metric_history GROUP BY ALL),
runs AS (SELECT DISTINCT team, dataset, "table", run_no FROM r),
ranked AS (SELECT *, row_number() OVER (PARTITION BY team, dataset, "table" ORDER BY run_no DESC) AS k FROM runs),
latest AS (SELECT r.* FROM r JOIN ranked USING (team, dataset, "table", run_no) WHERE k = 1),
prev AS (SELECT r.* FROM r JOIN ranked USING (team, dataset, "table", run_no) WHERE k = 2)
SELECT l.team, l.dataset, l."table", l.entity, l.instance, l.name, l.value AS latest_value,
       p.value AS previous_value, l.value - p.value AS change
FROM latest l LEFT JOIN prev p USING (team, dataset, "table", entity, instance, name)
"""


def suggestion_drift(spark: SparkSession, root: str) -> DataFrame:
    """Suggested (column, constraint) pairs added or removed between an identity's two newest runs."""
    return history.suggestion_drift(lake_table(spark, root, "suggestion_history"))


SUGGESTION_DRIFT_SQL = f"""
WITH r AS (SELECT DISTINCT team, dataset, "table", "column", constraint_code, {_RUN_NO} AS run_no
           FROM suggestion_history),
runs AS (SELECT DISTINCT team, dataset, "table", run_no FROM r),
ranked AS (SELECT *, row_number() OVER (PARTITION BY team, dataset, "table" ORDER BY run_no DESC) AS k FROM runs),
a AS (SELECT r.* FROM r JOIN ranked USING (team, dataset, "table", run_no) WHERE k = 1),
b AS (SELECT r.* FROM r JOIN ranked USING (team, dataset, "table", run_no) WHERE k = 2),
two AS (SELECT DISTINCT team, dataset, "table" FROM ranked WHERE k = 2)
SELECT team, dataset, "table", "column", constraint_code, 'added' AS change
FROM (SELECT team, dataset, "table", "column", constraint_code FROM a SEMI JOIN two USING (team, dataset, "table")
      EXCEPT SELECT team, dataset, "table", "column", constraint_code FROM b)
UNION ALL
SELECT team, dataset, "table", "column", constraint_code, 'removed' AS change
FROM (SELECT team, dataset, "table", "column", constraint_code FROM b
      EXCEPT SELECT team, dataset, "table", "column", constraint_code FROM a)
"""


def completeness_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per identity, column and day: completeness from that day's last quality run."""
    return history.completeness_trend(lake_table(spark, root, "metric_history"))


COMPLETENESS_TREND_SQL = f"""
WITH r AS (SELECT *, {_RUN_NO} AS run_no,
                  make_date(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT)) AS run_date
           FROM metric_history WHERE entity = 'Column' AND name = 'Completeness'),
l AS (SELECT team, dataset, "table", run_date, max(run_no) AS run_no FROM r GROUP BY ALL)
SELECT team, dataset, "table", instance AS "column", run_date, max(value) AS value
FROM r JOIN l USING (team, dataset, "table", run_date, run_no)
GROUP BY team, dataset, "table", instance, run_date
"""


def constraint_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each constraint of an identity failed across its verification runs."""
    return history.constraint_failure_rates(lake_table(spark, root, "check_history"))


CONSTRAINT_FAILURE_RATES_SQL = f"""
WITH per_run AS (
  SELECT team, dataset, "table", "constraint", {_RUN_NO} AS run_no,
         bool_or(constraint_status = 'Failure') AS failed
  FROM check_history GROUP BY ALL),
agg AS (
  SELECT team, dataset, "table", "constraint", count(*) AS runs,
         count(*) FILTER (WHERE failed) AS failed_runs,
         max(run_no) FILTER (WHERE failed) AS run_no
  FROM per_run GROUP BY ALL)
SELECT team, dataset, "table", "constraint", runs, failed_runs,
       failed_runs / runs AS failure_rate,
       CASE WHEN run_no IS NULL THEN NULL ELSE {_RUN_TIME} END AS last_failure
FROM agg
"""


def enabled_constraints_latest(spark: SparkSession, root: str) -> DataFrame:
    """Enabled suggested constraints of each identity's newest suggestion run."""
    return history.enabled_constraints_latest(lake_table(spark, root, "suggestion_history"))


ENABLED_CONSTRAINTS_LATEST_SQL = f"""
WITH r AS (SELECT *, {_RUN_NO} AS run_no FROM suggestion_history),
n AS (SELECT team, dataset, "table", max(run_no) AS run_no FROM r GROUP BY ALL)
SELECT team, dataset, "table", suggestion_hash_key, "column", min("constraint") AS "constraint", constraint_code
FROM r JOIN n USING (team, dataset, "table", run_no)
WHERE enable = 'Y'
GROUP BY team, dataset, "table", suggestion_hash_key, "column", constraint_code
"""

_PAYLOADS = {
    "suggestion": ("suggestion_history", ["column", "constraint", "constraint_code",
                                          "suggestion_hash_key", "enable", "table_hash_key"]),
    "check": ("check_history", ["check", "check_level", "check_status", "constraint",
                                "constraint_status", "constraint_message"]),
    "metric": ("metric_history", ["entity", "instance", "name", "value"]),
}


def run_results_history_read(spark: SparkSession, root: str) -> DataFrame:
    """Write the three histories as run-partitioned folders, read them back, count rows per run."""
    out = work_dir(spark, "result-history")
    parts = []
    for kind, (name, payload) in _PAYLOADS.items():
        table = lake_table(spark, root, name)
        append_partitioned(table, f"{out}/{RESULT_FOLDERS[kind]}", list(RUN_COLUMNS), clustered=True)
        schema = T.StructType([table.schema[c] for c in payload])
        back = read_results(spark, out, kind, schema)
        parts.append(back.groupBy(*RUN_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(kind).alias("kind"), *RUN_COLUMNS, "row_count"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


RUN_RESULTS_HISTORY_READ_SQL = """
SELECT 'suggestion' AS kind, team, dataset, "table", year, month, day, hour, "min", count(*) AS row_count
FROM suggestion_history GROUP BY ALL
UNION ALL
SELECT 'check', team, dataset, "table", year, month, day, hour, "min", count(*) FROM check_history GROUP BY ALL
UNION ALL
SELECT 'metric', team, dataset, "table", year, month, day, hour, "min", count(*) FROM metric_history GROUP BY ALL
"""


def metric_anomalies(spark: SparkSession, root: str, spread: float = 3.0, least_runs: int = 3) -> DataFrame:
    """Every stored metric beside the mean and deviation of the same metric in all earlier runs of its table.

    A value is anomalous when at least ``least_runs`` earlier runs have the metric and it lies more
    than ``spread`` standard deviations from their mean.  Of several rows in a run the largest
    counts.  Later runs never change an earlier run's row.
    """
    metric = ["entity", "instance", "name"]
    runs = lake_table(spark, root, "metric_history").groupBy(*RUN_COLUMNS, *metric).agg(F.max("value").alias("value"))
    earlier = Window.partitionBy(*IDENTITY_COLUMNS, *metric).orderBy(run_number()).rangeBetween(Window.unboundedPreceding, -1)
    # Sums of equal values can be off in the last digit, so a constant history is told by its bounds.
    low, constant = F.min("value").over(earlier), F.min("value").over(earlier) == F.max("value").over(earlier)
    found = runs.select(
        *RUN_COLUMNS, *metric, "value", F.count("value").over(earlier).alias("earlier_runs"),
        F.when(constant, low).otherwise(F.avg("value").over(earlier)).alias("mean"),
        F.when(constant, 0.0).otherwise(F.stddev_pop("value").over(earlier)).alias("stddev"))
    far = F.abs(F.col("value") - F.col("mean")) > spread * F.col("stddev")
    return found.withColumn("anomalous", F.coalesce((F.col("earlier_runs") >= least_runs) & far, F.lit(False)))


METRIC_ANOMALIES_SQL = f"""
WITH runs AS (
  SELECT team, dataset, "table", year, month, day, hour, "min", entity, instance, name, max(value) AS value
  FROM metric_history GROUP BY ALL),
pairs AS (
  SELECT a.*, b.value AS earlier
  FROM (SELECT *, {_RUN_NO} AS run_no FROM runs) a LEFT JOIN (SELECT *, {_RUN_NO} AS run_no FROM runs) b
    ON a.team = b.team AND a.dataset = b.dataset AND a."table" = b."table" AND a.entity = b.entity
   AND a.instance = b.instance AND a.name = b.name AND b.run_no < a.run_no),
found AS (
  SELECT team, dataset, "table", year, month, day, hour, "min", entity, instance, name, value, count(earlier) AS earlier_runs,
         CASE WHEN min(earlier) = max(earlier) THEN min(earlier) ELSE avg(earlier) END AS mean,
         CASE WHEN min(earlier) = max(earlier) THEN 0 ELSE stddev_pop(earlier) END AS stddev
  FROM pairs GROUP BY team, dataset, "table", year, month, day, hour, "min", entity, instance, name, value)
SELECT *, coalesce(earlier_runs >= 3 AND abs(value - mean) > 3 * stddev, false) AS anomalous FROM found
"""
