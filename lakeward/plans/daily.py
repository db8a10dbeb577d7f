"""The daily run of a feed: land its records, build bronze, verify the days that have new rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.json import is_json_object
from lakeward.functions.runs import RUN_COLUMNS, TableId
from lakeward.operators import checks as C
from lakeward.plans import ingest as I
from lakeward.plans import quality as Q
from lakeward.session import cut_lineage, lake_table, work_dir
from lakeward.sources.files import RESULT_FOLDERS, read_if_present, read_raw
from lakeward.sources.sinks import add_runs, append_partitioned
from lakeward.streaming.bronze import DATE_PARTS, build_bronze
from lakeward.streaming.landing import land_raw
from lakeward.streaming.records import utc_date
from lakeward.streaming.runner import run_to_end

LEDGER_SCHEMA = ("ingest_date date, records long, parsed long, constraints long, failures long, check_status string, "
                 "run int")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The newest entry of every day that the daily run below ``root`` has finished."""
    entries = read_if_present(spark, f"{root}/ledger")
    if entries is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return entries.groupBy("ingest_date").agg(F.max_by(F.struct(*entries.columns), "run").alias("e")).select("e.*")


def run_days(records: DataFrame, root: str, stream_name: str, feed: str, schema: T.StructType, table_id: TableId,
             constraints: list[C.Constraint], keyed: DataFrame) -> DataFrame:
    """Entry point: bring the lake below ``root`` up to date with a stream of ``records``; return its ledger.

    A record's UTC arrival date is its ingest date.  New records are landed in
    ``root/raw`` and parsed into ``root/bronze``, both by checkpointed streams.
    Every date whose bronze partition holds more rows than the ledger says is
    then verified on its own against ``constraints`` (``keyed`` counts them, as
    :func:`lakeward.plans.quality.read_stored_checks` gives both), all new dates
    in one grouped scan.  Results are added to ``root/results`` under the table
    identity and the date, 00:00 for its first run and a minute later for each
    time that late records made it run again.

    The ledger is written last: a run that was stopped is completed by the next
    one, and a run without new records adds nothing.
    """
    spark = records.sparkSession
    run_to_end(land_raw(records, f"{root}/raw", f"{root}/raw-checkpoint", stream_name, feed,
                        utc_date(F.col("approximate_arrival_ts"))))
    own_date = F.make_date(*DATE_PARTS)
    run_to_end(build_bronze(spark, f"{root}/raw", feed, f"{root}/bronze", f"{root}/bronze-checkpoint", schema, own_date))
    bronze = read_if_present(spark, f"{root}/bronze")
    if bronze is None:
        return read_ledger(spark, root)

    day = own_date.alias("ingest_date")
    done = read_ledger(spark, root).select("ingest_date", F.col("records").alias("before"), "run")
    grown = (bronze.groupBy(*DATE_PARTS).agg(F.count(F.lit(1)).alias("records")).select(day, "records")
             .join(done, "ingest_date", "left").where("before is null or records > before"))
    # One row per new day, so that the scans below read only their partitions.
    days = {r.ingest_date: (r.run + 1 if r.run is not None else 0) for r in grown.collect()}
    if not days:
        return read_ledger(spark, root)
    is_new = own_date.isin(*days)
    runs = spark.createDataFrame(list(days.items()), "ingest_date date, run int")
    counts = read_raw(spark, f"{root}/raw", feed).where(is_new).groupBy(day).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_json_object(F.col("data"))).alias("parsed"))
    results = cut_lineage(C.verify(bronze.where(is_new), constraints, DATE_PARTS).withColumn("ingest_date", own_date), "daily-checks")
    _add_results(results.join(runs, "ingest_date"), f"{root}/results", table_id)
    failed = F.col("constraint_status") == "Failure"
    checked = keyed.join(results.select("ingest_date", "idx", "constraint_status"), "idx").groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("constraints"), F.count_if(failed).alias("failures"))
    entries = counts.join(runs, "ingest_date").join(checked, "ingest_date", "left").na.fill(0, ["constraints", "failures"])
    entries = entries.withColumn("check_status", F.when(F.col("failures") > 0, C.CHECK_LEVEL).otherwise("Success"))
    append_partitioned(entries.select(*read_ledger(spark, root).columns).coalesce(1), f"{root}/ledger", [])
    return read_ledger(spark, root)


def _add_results(results: DataFrame, root: str, table_id: TableId) -> None:
    """Check results of several days, each under its own run."""
    started = F.make_timestamp_ntz(*DATE_PARTS, F.lit(0), F.col("run"), F.lit(0))
    parts = {c: F.date_format(started, f) for c, f in zip(RUN_COLUMNS[3:], ("yyyy", "MM", "dd", "HH", "mm"))}
    identity = {"team": F.lit(table_id.team), "dataset": F.lit(table_id.dataset), "table": F.lit(table_id.table)}
    rows = results.select(*Q.CHECK_RESULT, *[c.alias(n) for n, c in (identity | parts).items()])
    add_runs(rows, f"{root}/{RESULT_FOLDERS['check']}", "daily-run")


def daily_lake_run(spark: SparkSession, root: str) -> DataFrame:
    """Each day's daily-cases records landed, parsed and verified against the stored constraints; one row per day."""
    suggestions = lake_table(spark, root, "suggestion_history")
    constraints, keyed = Q.read_stored_checks(Q.stored_checks(suggestions, Q.DAILYCASES_ID))
    ledger = run_days(I.record_stream(spark, root), work_dir(spark, "daily-lake"), I.DAILYCASES_STREAM, I.DAILYCASES_FEED,
                      I.dailycases_schema(), Q.DAILYCASES_ID, constraints, keyed)
    return ledger.drop("run")
