"""Jobs that follow case reports through the ingest dates of the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.operators.lines import DAILYCASES_HEADER
from lakeward.plans.bronze import INGEST_DATE, case_reports, report_order, report_values
from lakeward.session import lake_table

REPORT = ["area_code", "report_date"]


def report_versions(df: DataFrame) -> DataFrame:
    """Every version of each case report, with the ingest dates between which it was the newest.

    ``valid_to`` is null for the version that still holds.  Replays, older content that
    arrives late and text that gives the same values start no version.  Rows are first
    reduced to one per report and ingest date, so a window never holds more than the dates.
    """
    date = F.make_date(*INGEST_DATE).alias("valid_from")
    daily = case_reports(df).groupBy("area_code", F.col("report_date").cast("date").alias("report_date"), date).agg(F.max(report_order()).alias("r"))
    by_date = Window.partitionBy(*REPORT).orderBy("valid_from")
    state = daily.withColumn("r", F.max("r").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    state = state.select(*REPORT, "valid_from", F.struct(*report_values("r")).alias("held"))
    # A missing earlier state differs from every state, also from one that holds nulls only.
    begins = state.withColumn("earlier", F.lag("held").over(by_date)).where(~F.col("held").eqNullSafe(F.col("earlier")))
    return begins.select(*REPORT, "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"), "held.*")


def case_report_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each case report, from which the table of any past ingest date can be restored."""
    return report_versions(lake_table(spark, root, "bronze_cases"))


def report_arrivals(df: DataFrame) -> DataFrame:
    """Per ingest date: rows, and case reports that were new, changed, or brought only content seen before.

    Content is compared exactly over all text columns.  Equal rows become one before anything
    is compared, with the dates on which they came.  A date without reports has zeros.
    """
    date = F.make_date(*INGEST_DATE)
    contents = case_reports(df).groupBy(*DAILYCASES_HEADER).agg(F.collect_set(date).alias("dates"))
    came = contents.select(*REPORT, F.array_min("dates").alias("first"), F.explode("dates").alias("date"))
    came = came.groupBy(*REPORT, "date").agg(F.max(F.col("date") == F.col("first")).alias("fresh"))
    came = came.withColumn("new", F.col("date") == F.min("date").over(Window.partitionBy(*REPORT)))
    counts = came.groupBy("date").agg(
        F.count("*").alias("reports"), F.count_if("new").alias("new_reports"),
        F.count_if(F.col("fresh") & ~F.col("new")).alias("changed_reports"), F.count_if(~F.col("fresh")).alias("repeated_reports"))
    rows = df.groupBy(*INGEST_DATE).agg(F.count("*").alias("rows")).withColumn("date", date)
    found = [F.coalesce(c, F.lit(0)).alias(c) for c in ("reports", "new_reports", "changed_reports", "repeated_reports")]
    return rows.join(counts, "date", "left").select(*INGEST_DATE, "rows", *found)


def new_reports_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Case reports per ingest date: new, changed or merely repeated, so that replays and stalled feeds stand out."""
    return report_arrivals(lake_table(spark, root, "bronze_cases"))


NEW_REPORTS_BY_DAY_SQL = """
WITH dated AS (
  SELECT *, make_date(year, month, day) AS date,
         regexp_matches(area_code, '\\S') AND regexp_full_match(report_date, '\\d{4}-\\d\\d-\\d\\d')
           AND try_cast(report_date AS DATE) IS NOT NULL AS report
  FROM bronze_cases),
seen AS (
  SELECT area_code, report_date, date,
         min(date) OVER (PARTITION BY area_code, report_date) AS first_report,
         min(date) OVER (PARTITION BY active, area_code, area_name, confirmed, country, deaths, fatality_ratio, incidence_rate,
                                      lat, lon, note, parent_area, recovered, report_date, tests_done, updated_at) AS first_content
  FROM dated WHERE report),
reports AS (
  SELECT date, date = min(first_report) AS new, bool_or(date = first_content) AS fresh
  FROM seen GROUP BY area_code, report_date, date),
counts AS (
  SELECT date, count(*) AS reports, count(*) FILTER (new) AS new_reports,
         count(*) FILTER (fresh AND NOT new) AS changed_reports, count(*) FILTER (NOT fresh) AS repeated_reports
  FROM reports GROUP BY date)
SELECT year, month, day, count(*) AS rows, coalesce(any_value(reports), 0), coalesce(any_value(new_reports), 0),
       coalesce(any_value(changed_reports), 0), coalesce(any_value(repeated_reports), 0)
FROM dated LEFT JOIN counts USING (date) GROUP BY year, month, day
"""
