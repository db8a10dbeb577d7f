"""Jobs over the bronze table: area and lag reports, duplicates, JSON payloads, states and sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions import patterns as P
from lakeward.operators import states as S
from lakeward.operators.lines import DAILYCASES_HEADER
from lakeward.operators.metrics import numeric_text
from lakeward.operators.profile import column_stats
from lakeward.session import lake_table, work_dir
from lakeward.sources.sinks import append_partitioned

INGEST_DATE = ["year", "month", "day"]
READING_COLUMNS = ["confirmed", "deaths", "recovered", "active", "tests_done", "incidence_rate", "fatality_ratio", "lat", "lon"]
LAKE_TABLES = ["stream_records", "landing_files", "raw_zone", "bronze_cases", "suggestion_history",
               "check_history", "metric_history"]


def _bronze(spark, root):
    return lake_table(spark, root, "bronze_cases")


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every lake table, repeated rows counted."""
    parts = [lake_table(spark, root, t).agg(F.count(F.lit(1)).alias("size"))
             .select(F.lit(t).alias("table_name"), "size") for t in LAKE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SIZES_SQL = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS size FROM {t}" for t in LAKE_TABLES)


def hot_area_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest date: completeness and integral share of confirmed for the hot area and the rest.

    The hot area is found with a partially aggregated count per area; the one
    winning code is joined back as a one-row broadcast.
    """
    df = _bronze(spark, root)
    hot = (df.where(F.col("area_code").isNotNull()).groupBy("area_code").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("area_code").asc()).limit(1)
           .select(F.col("area_code").alias("hot_code"), F.lit(True).alias("is_hot")))
    tagged = df.join(F.broadcast(hot), df["area_code"] == hot["hot_code"], "left")
    group = F.when(F.col("is_hot"), "hot").otherwise("other").alias("area_group")
    confirmed = F.col("confirmed")
    return tagged.groupBy(*INGEST_DATE, group).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(confirmed) / F.count(F.lit(1))).alias("confirmed_complete"),
        F.try_divide(F.count_if(P.is_integral(confirmed)), F.count(confirmed)).alias("confirmed_integral"),
    )


HOT_AREA_QUALITY_BY_DAY_SQL = """
WITH hot AS (SELECT area_code FROM bronze_cases WHERE area_code IS NOT NULL
             GROUP BY area_code ORDER BY count(*) DESC, area_code ASC LIMIT 1),
t AS (SELECT b.*, CASE WHEN b.area_code = (SELECT area_code FROM hot) THEN 'hot' ELSE 'other' END AS area_group
      FROM bronze_cases b)
SELECT year, month, day, area_group, count(*) AS "rows", count(confirmed) / count(*) AS confirmed_complete,
       CASE WHEN count(confirmed) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE regexp_full_match(confirmed, '[+-]?[0-9]+')) / count(confirmed) END
         AS confirmed_integral
FROM t GROUP BY ALL"""


def report_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per whole-day lag between ingest date and the report's own date."""
    df = _bronze(spark, root)
    rd = F.col("report_date")
    valid = rd.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    lag = F.datediff(F.make_date(*[F.col(c) for c in INGEST_DATE]), F.when(valid, F.try_to_date(rd, "yyyy-MM-dd")))
    per_lag = df.groupBy(lag.cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct lag: the total is a window over that small table.
    return per_lag.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


REPORT_LAG_DISTRIBUTION_SQL = """
WITH l AS (SELECT CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(make_date(year, month, day) - CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE)
                                 AS INTEGER) END AS lag_days
           FROM bronze_cases)
SELECT lag_days, count(*) AS "rows", count(*) / (SELECT count(*) FROM bronze_cases) AS share FROM l GROUP BY ALL"""


def bronze_row_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest date: rows, distinct rows (null equal to null) and repeated rows."""
    df = _bronze(spark, root)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(*INGEST_DATE).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).withColumn(
        "repeated", F.col("rows") - F.col("distinct_rows"))


BRONZE_ROW_DUPLICATES_SQL = """
WITH d AS (SELECT year, month, day, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bronze_cases) GROUP BY ALL),
r AS (SELECT year, month, day, count(*) AS "rows" FROM bronze_cases GROUP BY ALL)
SELECT year, month, day, "rows", distinct_rows, "rows" - distinct_rows AS repeated FROM r JOIN d USING (year, month, day)"""


def rows_to_json(df: DataFrame) -> DataFrame:
    """Each row as one JSON object holding every column, nulls written as JSON null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("data"))


def rows_to_json_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows as JSON object payloads for republishing."""
    return rows_to_json(_bronze(spark, root))


def partition_metric_states(spark: SparkSession, root: str) -> DataFrame:
    """Metric states per ingest date and column, stored as a table partitioned by ingest date."""
    out = work_dir(spark, "metric-states")
    states = S.metric_states(_bronze(spark, root), INGEST_DATE)
    append_partitioned(states, out, INGEST_DATE, clustered=True)
    stored = spark.read.parquet(out)
    return stored.select(*INGEST_DATE, "column", "rows", "non_null", "numeric_count", "numeric_sum",
                         "numeric_min", "numeric_max", "sum_squares")


def _states_sql() -> str:
    from lakeward.plans.quality_sql import profile_cte
    return "WITH " + profile_cte("bronze_cases", "year, month, day") + """,
states AS (
  SELECT year, month, day, "column", count(*) AS "rows", count(v) AS non_null, count(r) AS numeric_count,
         coalesce(sum(r), 0) AS numeric_sum, min(r) AS numeric_min, max(r) AS numeric_max,
         coalesce(sum(r * r), 0) AS sum_squares
  FROM c GROUP BY ALL)"""


PARTITION_METRIC_STATES_SQL = _states_sql() + "\nSELECT * FROM states"


def metric_state_merge(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table metrics merged from the stored per-date states, without reading bronze again."""
    out = work_dir(spark, "metric-states")
    append_partitioned(S.metric_states(_bronze(spark, root), INGEST_DATE), out, INGEST_DATE, clustered=True)
    return S.merge_states(spark.read.parquet(out))


def _merge_sql() -> str:
    from lakeward.plans.quality_sql import profile_cte
    return "WITH " + profile_cte("bronze_cases") + """
SELECT "column", n AS size, completeness, rc AS numeric_count, ravg AS mean, rmin AS min, rmax AS max,
       CASE WHEN rc > 0 THEN rsd END AS stddev
FROM d"""


METRIC_STATE_MERGE_SQL = _merge_sql()


def growing_table_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of the numeric readings as the table stood after each ingest date, from sketches carried between runs."""
    return S.growing_quartiles(_bronze(spark, root), work_dir(spark, "quartile-sketches"), INGEST_DATE, READING_COLUMNS)


def frequent_values(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Values that fill more than one percent of a column, merged from summaries stored per ingest date."""
    out = work_dir(spark, "frequent-values")
    append_partitioned(S.frequent_states(_bronze(spark, root), INGEST_DATE), out, [])
    return S.merge_frequent(spark.read.parquet(out), share)


def returning_reports_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Case reports (area and report date) per ingest date, split into new ones and those an earlier date had."""
    df = _bronze(spark, root)
    report = F.when(F.col("area_code").isNotNull() & F.col("report_date").isNotNull(), F.to_json(F.array("area_code", "report_date")))
    return S.returning_keys(df, work_dir(spark, "report-keys"), INGEST_DATE, report)


def approx_distinct_state_merge(spark: SparkSession, root: str) -> DataFrame:
    """Distinct estimates per column and month and for the whole table, from stored daily sketches."""
    out = work_dir(spark, "distinct-sketches")
    append_partitioned(S.distinct_sketches(_bronze(spark, root), INGEST_DATE), out, INGEST_DATE, clustered=True)
    stored = spark.read.parquet(out)
    monthly = S.merge_sketches(stored, ["year", "month"])
    whole = S.merge_sketches(stored, []).select(F.lit(None).cast("int").alias("year"),
                                                F.lit(None).cast("int").alias("month"), "column", "approx_distinct")
    return monthly.select("column", "year", "month", "approx_distinct").unionByName(
        whole.select("column", "year", "month", "approx_distinct"))


def daily_metric_accumulation(spark: SparkSession, root: str) -> DataFrame:
    """Rows and non-null counts per column carried forward over ingest dates, with completeness to date."""
    return carry_completeness(_bronze(spark, root), work_dir(spark, "running-totals"))


def carry_completeness(df: DataFrame, totals_root: str) -> DataFrame:
    """Completeness to date per ingest date and column, continued from the totals stored at ``totals_root``."""
    def daily(rows: DataFrame) -> DataFrame:
        stats = column_stats(rows, INGEST_DATE, families=frozenset())
        return stats.select(*INGEST_DATE, "column", F.col("n").alias("rows_to_date"),
                            F.col("non_null").alias("non_null_to_date"))

    totals = S.carry_totals(df, totals_root, INGEST_DATE, "column", daily)
    return totals.withColumn("completeness_to_date", F.col("non_null_to_date") / F.col("rows_to_date"))


DAILY_METRIC_ACCUMULATION_SQL = _states_sql() + """
SELECT year, month, day, "column",
       sum("rows") OVER w AS rows_to_date, sum(non_null) OVER w AS non_null_to_date,
       sum(non_null) OVER w / sum("rows") OVER w AS completeness_to_date
FROM states WINDOW w AS (PARTITION BY "column" ORDER BY year, month, day)"""


def report_time(text: Column) -> Column:
    """A report's update time in UTC, written yyyy-MM-dd HH:mm:ss or dd/MM/yyyy HH:mm; null for other text."""
    parts = F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$2-$1 $4:00")
    return F.when(parts.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
                  F.concat(parts, F.lit("Z")).try_cast("timestamp"))


def case_reports(df: DataFrame) -> DataFrame:
    """Rows with an area code and a valid report date."""
    return df.where(F.col("area_code").rlike(r"\S") & F.col("report_date").rlike(r"\A\d{4}-\d\d-\d\d\z") & F.col("report_date").try_cast("date").isNotNull())


def report_order() -> Column:
    """A report's content as a struct whose greatest value is the newest."""
    texts = sorted(c for c in DAILYCASES_HEADER if c not in ("area_code", "report_date"))
    return F.struct(report_time(F.col("updated_at")).alias("time"), *texts)


def report_values(report: str) -> list[Column]:
    """Typed columns of a struct made by ``report_order``."""
    def whole(name: str) -> Column:
        return F.when(P.is_integral(F.col(f"{report}.{name}")), F.col(f"{report}.{name}").try_cast("bigint")).alias(name)

    def number(name: str) -> Column:
        return numeric_text(F.col(f"{report}.{name}")).alias(name)

    texts = [F.col(f"{report}.{name}").alias(name) for name in ("area_name", "parent_area", "country")]
    return [*texts, F.col(f"{report}.time").alias("updated_at"), number("lat"), number("lon"),
            *map(whole, ("confirmed", "deaths", "recovered", "active", "tests_done")),
            number("incidence_rate"), number("fatality_ratio"), F.col(f"{report}.note").alias("note")]


def newest_reports(df: DataFrame) -> DataFrame:
    """The newest report per area and report date, typed: one row of ``df`` each, chosen by update time.

    Rows without an area code or a valid report date are no reports.  Equal
    update times are settled by the other columns in name order, so reruns agree.
    The choice is a partial aggregate, so a hot area never reaches one task whole.
    """
    newest = case_reports(df).groupBy("area_code", F.col("report_date").cast("date").alias("report_date")).agg(F.max(report_order()).alias("r"))
    return newest.select("area_code", "report_date", *report_values("r"))


def current_case_reports(spark: SparkSession, root: str) -> DataFrame:
    """Bronze as a typed table of the newest report per area and report date."""
    return newest_reports(_bronze(spark, root))
