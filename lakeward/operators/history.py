"""Queries over the run-partitioned result histories.

A run is (team, dataset, table, year, month, day, hour, min).  Newest and
previous runs are found with partial aggregates per identity, never with a
window over all rows of an identity, so one identity holding a third of the
history still spreads over many tasks.  Rows are matched back to their run by
an equi-join on (identity, run number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.runs import IDENTITY_COLUMNS, run_number, run_time_from_number

ID = list(IDENTITY_COLUMNS)


def with_run_number(results: DataFrame) -> DataFrame:
    return results.withColumn("run_no", run_number())


def newest_runs(results: DataFrame) -> DataFrame:
    """(identity, run_no) of each identity's newest run."""
    return with_run_number(results).groupBy(*ID).agg(F.max("run_no").alias("run_no"))


def previous_runs(results: DataFrame, newest: DataFrame) -> DataFrame:
    """(identity, run_no) of the run before each identity's newest one, where it exists."""
    runs = with_run_number(results).select(*ID, "run_no").distinct()
    earlier = runs.join(newest.withColumnRenamed("run_no", "newest_no"), ID).where(
        F.col("run_no") < F.col("newest_no"))
    return earlier.groupBy(*ID).agg(F.max("run_no").alias("run_no"))


def latest_run(results: DataFrame) -> DataFrame:
    """All rows of each identity's newest run, repeated rows kept, with ``run_no``."""
    numbered = with_run_number(results)
    return numbered.join(newest_runs(results), ID + ["run_no"], "left_semi").select(*numbered.columns)


def latest_check_failures(checks: DataFrame) -> DataFrame:
    latest = latest_run(checks).where(F.col("constraint_status") == "Failure")
    return (latest.groupBy(*ID, "run_no", "constraint", "constraint_message")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(*ID, run_time_from_number(F.col("run_no")).alias("run_time"),
                    "constraint", "constraint_message", "rows"))


def table_health_summary(checks: DataFrame, metrics: DataFrame) -> DataFrame:
    check_runs = with_run_number(checks)
    per_run = check_runs.groupBy(*ID, "run_no").agg(
        F.count(F.lit(1)).alias("constraints"),
        F.count_if(F.col("constraint_status") == "Failure").alias("failures"),
        F.max((F.col("check_status") == "Error").cast("int")).alias("has_error"),
    )
    per_identity = per_run.groupBy(*ID).agg(
        F.max("run_no").alias("run_no"), F.count(F.lit(1)).alias("runs"))
    newest = per_run.join(per_identity, ID + ["run_no"])
    sizes = (with_run_number(metrics)
             .where((F.col("entity") == "Dataset") & (F.col("name") == "Size"))
             .groupBy(*ID, "run_no").agg(F.max("value").alias("size")))
    return newest.join(sizes, ID + ["run_no"], "left").select(
        *ID,
        run_time_from_number(F.col("run_no")).alias("last_run"),
        "constraints", "failures",
        F.when(F.col("has_error") == 1, "Error").otherwise("Success").alias("status"),
        "size", "runs",
    )


def metric_change_between_runs(metrics: DataFrame) -> DataFrame:
    keys = ID + ["entity", "instance", "name"]
    per_run = (with_run_number(metrics).groupBy(*keys, "run_no")
               .agg(F.max("value").alias("value")))
    newest = newest_runs(metrics)
    previous = previous_runs(metrics, newest)
    latest = per_run.join(newest, ID + ["run_no"]).select(*keys, F.col("value").alias("latest_value"))
    before = per_run.join(previous, ID + ["run_no"]).select(*keys, F.col("value").alias("previous_value"))
    return latest.join(before, keys, "left").select(
        *keys, "latest_value", "previous_value",
        (F.col("latest_value") - F.col("previous_value")).alias("change"))


def suggestion_drift(suggestions: DataFrame) -> DataFrame:
    pairs = with_run_number(suggestions).select(*ID, "run_no", "column", "constraint_code").distinct()
    newest = newest_runs(suggestions)
    previous = previous_runs(suggestions, newest)
    now = pairs.join(newest, ID + ["run_no"]).drop("run_no").withColumn("in_new", F.lit(True))
    before = pairs.join(previous, ID + ["run_no"]).drop("run_no").withColumn("in_old", F.lit(True))
    both = now.join(before, ID + ["column", "constraint_code"], "full_outer")
    with_previous = both.join(previous.select(*ID), ID, "left_semi")
    return with_previous.where(F.col("in_new").isNull() | F.col("in_old").isNull()).select(
        *ID, "column", "constraint_code",
        F.when(F.col("in_new"), "added").otherwise("removed").alias("change"))


def completeness_trend(metrics: DataFrame) -> DataFrame:
    rows = (with_run_number(metrics)
            .where((F.col("entity") == "Column") & (F.col("name") == "Completeness"))
            .withColumn("run_date", F.make_date(F.col("year").cast("int"), F.col("month").cast("int"),
                                                F.col("day").cast("int"))))
    last = rows.groupBy(*ID, "run_date").agg(F.max("run_no").alias("run_no"))
    return (rows.join(last, ID + ["run_date", "run_no"])
            .groupBy(*ID, F.col("instance").alias("column"), "run_date")
            .agg(F.max("value").alias("value")))


def constraint_failure_rates(checks: DataFrame) -> DataFrame:
    per_run = (with_run_number(checks).groupBy(*ID, "constraint", "run_no")
               .agg(F.max((F.col("constraint_status") == "Failure").cast("int")).alias("failed")))
    return per_run.groupBy(*ID, "constraint").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("failed").cast("bigint").alias("failed_runs"),
        F.max(F.when(F.col("failed") == 1, F.col("run_no"))).alias("last_failed_no"),
    ).select(
        *ID, "constraint", "runs", "failed_runs",
        (F.col("failed_runs") / F.col("runs")).alias("failure_rate"),
        run_time_from_number(F.col("last_failed_no")).alias("last_failure"),
    )


def enabled_constraints_latest(suggestions: DataFrame) -> DataFrame:
    latest = latest_run(suggestions).where(F.col("enable") == "Y")
    return latest.groupBy(*ID, "suggestion_hash_key", "column", "constraint_code").agg(
        F.min("constraint").alias("constraint")
    ).select(*ID, "suggestion_hash_key", "column", "constraint", "constraint_code")


def latest_run_rows(results: DataFrame) -> DataFrame:
    """Rows of each identity's newest run, in the table's own columns."""
    return latest_run(results).select(*results.columns)
