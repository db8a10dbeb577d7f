"""Quality jobs over the bronze table: metrics, profiles, suggestions, verification, runs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.runs import RUN_COLUMNS, TableId, run_columns
from lakeward.operators import checks as C
from lakeward.operators import metrics as M
from lakeward.operators.profile import col, column_stats, profile
from lakeward.operators import suggest as S
from lakeward.operators.history import latest_run
from lakeward.operators.states import carry_totals
from lakeward.session import cut_lineage, lake_table, work_dir
from lakeward.sources.files import RESULT_FOLDERS, read_if_present, read_table
from lakeward.sources.sinks import append_partitioned, write_results
from lakeward.streaming.bronze import load_metrics
from lakeward.streaming.runner import run_to_end

INGEST_DATE = ["year", "month", "day"]
# Count and rate columns of the daily-cases feed, plus the ingest date parts.
MEASURE_COLUMNS = ["confirmed", "deaths", "recovered", "active", "tests_done", "incidence_rate",
                   "fatality_ratio", "lat", "lon", "year", "month", "day"]
# Countries the daily-cases feed reports on, as spelled in the feed.
KNOWN_COUNTRIES = ["Arvenia", "Bostrel", "Calimar", "Dunesk", "Estoria", "Fenwald"]
EVENTS_ID = TableId("shared", "stream", "events")
CHECK_RESULT = ["check", "check_level", "check_status", "constraint", "constraint_status", "constraint_message"]
DAILYCASES_ID = TableId("epi", "surveillance", "dailycases")


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return lake_table(spark, root, "bronze_cases")


def payload_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in INGEST_DATE]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


# ---------------------------------------------------------------- single metrics

def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of non-null values in each bronze column; empty text counts as present."""
    stats = column_stats(bronze(spark, root), families=frozenset())
    return stats.select("column", "non_null", "completeness")


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate (relative standard deviation 0.05) of distinct non-null values per column."""
    return column_stats(bronze(spark, root), families=frozenset({"approx"})).select("column", "approx_distinct")


def column_distinctness(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct tuples / non-all-null rows, per payload column and for (area_code, report_date)."""
    df = bronze(spark, root)
    sets = [(c,) for c in payload_columns(df)] + [("area_code", "report_date")]
    return M.distinctness(df, sets)


def predicate_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows meeting each named row predicate of the daily-cases feed."""
    df = bronze(spark, root)
    confirmed, deaths = M.numeric_text(F.col("confirmed")), M.numeric_text(F.col("deaths"))
    predicates = {
        "confirmed_non_negative": F.col("confirmed").isNull() | (confirmed >= 0),
        "country_known": F.col("country").isNull() | F.col("country").isin(*KNOWN_COUNTRIES),
        "deaths_within_confirmed": deaths <= confirmed,
    }
    return M.compliance(df, predicates)


def data_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Value-class counts of each text column and the column's detected type."""
    df = bronze(spark, root)
    stats = column_stats(df, columns=string_columns(df), families=frozenset({"classes"}))
    return stats.select("column", (F.col("n") - F.col("non_null")).alias("n_null"), "n_integral",
                        "n_fractional", "n_boolean", "n_string", "detected_type")


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, mean, sum and population standard deviation of numeric readings."""
    stats = column_stats(bronze(spark, root), columns=MEASURE_COLUMNS,
                         families=frozenset({"numeric", "summary"}))
    return stats.select("column", F.col("num_count").alias("count"), F.col("num_min").alias("min"),
                        F.col("num_max").alias("max"), F.col("num_mean").alias("mean"),
                        F.col("num_sum").alias("sum"), F.col("num_stddev").alias("stddev"))


def column_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles (rank error at most 0.01% of rows) of the numeric readings."""
    return M.quartiles(bronze(spark, root), MEASURE_COLUMNS)


def value_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of every value of each column with at most 120 distinct values."""
    prof, hist = profile(bronze(spark, root))
    return hist.join(prof.select("column", "n"), "column").select(
        "column", "value", "count", F.try_divide(F.col("count"), F.col("n")).alias("ratio"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, completeness, estimated distinct count, detected type and histogram flag per column."""
    prof, _ = profile(bronze(spark, root))
    return prof.select("column", F.col("n").alias("size"), "completeness", "approx_distinct",
                       "detected_type", "has_histogram")


def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each bronze column's completeness and detected type.

    Profiles are computed per ingest month in one grouped scan; each month is
    compared with the column's previous month present.  The window holds one
    row per month and column, however many rows the table has.
    """
    stats = column_stats(bronze(spark, root), ["year", "month"], families=frozenset({"classes"}))
    w = Window.partitionBy("column").orderBy("year", "month")
    prev_c, prev_t = F.lag("completeness").over(w), F.lag("detected_type").over(w)
    return stats.select(
        "year", "month", "column", F.col("n").alias("rows"), "non_null", "completeness", "detected_type",
        prev_c.alias("previous_completeness"), (F.col("completeness") - prev_c).alias("completeness_change"),
        prev_t.alias("previous_detected_type"),
        F.when(prev_t.isNotNull(), F.col("detected_type") != prev_t).alias("type_changed"))


# ---------------------------------------------------------------- suggestions

def _suggestions(df: DataFrame, group_cols=(), rules=S.RULES) -> tuple[DataFrame, DataFrame]:
    """Suggestions of ``rules`` and profile of ``df``; histograms are built only for range rules.

    Suggestions (at most six per column and group) are read by several
    writers, so they are materialised once: in one partition for a whole
    table, in as many as the session's shuffle partitions when grouped.
    """
    if S.RANGE_RULES.isdisjoint(rules):
        prof, hist = cut_lineage(column_stats(df, list(group_cols)), "profile"), None
    else:
        prof, hist = profile(df, group_cols)
    sugg = S.suggest(prof, hist, group_cols, rules)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) if group_cols else 1
    return cut_lineage(sugg.coalesce(parts), "suggestions"), prof


def suggest_constraints(spark: SparkSession, root: str) -> DataFrame:
    """All six suggestion rules applied to every bronze column."""
    sugg, _ = _suggestions(bronze(spark, root))
    return sugg.select("column", "rule", "bound", "data_type", "values")


def _rule(spark, root, rule) -> DataFrame:
    return _suggestions(bronze(spark, root), rules=(rule,))[0]


def suggest_complete(spark: SparkSession, root: str) -> DataFrame:
    """Columns without nulls, for an is-complete constraint."""
    return _rule(spark, root, "complete").select("column")


def suggest_retain_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Partly-null columns with a lower confidence bound on their completeness."""
    return _rule(spark, root, "retain_completeness").select(
        "column", F.col("metric").alias("completeness"), "bound")


def suggest_retain_type(spark: SparkSession, root: str) -> DataFrame:
    """Text columns whose values all look integral, fractional or boolean."""
    return _rule(spark, root, "retain_type").select("column", "data_type")


def suggest_categorical_range(spark: SparkSession, root: str) -> DataFrame:
    """Low-cardinality text columns with few one-off values, with all their values."""
    return _rule(spark, root, "categorical_range").select("column", F.col("values").alias("allowed_values"))


def suggest_fractional_categorical_range(spark: SparkSession, root: str) -> DataFrame:
    """Text columns mostly covered by their top values, with the share covered and its bound."""
    return _rule(spark, root, "fractional_categorical_range").select(
        "column", F.col("values").alias("top_values"), F.col("metric").alias("compliance"), "bound")


def suggest_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns (declared, or text detected as numbers) whose minimum is at least zero."""
    return _rule(spark, root, "non_negative").select("column")


def suggestion_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Numbered, keyed suggestions of the bronze table, as a quality run appends them."""
    sugg, _ = _suggestions(bronze(spark, root))
    return suggestion_catalog_of(sugg, DAILYCASES_ID)


def suggestion_catalog_of(sugg: DataFrame, table_id: TableId, group_cols=()) -> DataFrame:
    return S.suggestion_catalog(sugg, table_id, group_cols)


# ---------------------------------------------------------------- verification

def _first_half_constraints(df: DataFrame) -> list[C.Constraint]:
    sugg, _ = _suggestions(df.where(F.col("month") <= 6))
    return C.constraints_of(sugg)


def verify_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Constraints suggested on January to June, verified on the whole table in one scan."""
    df = bronze(spark, root)
    result = C.verify(df, _first_half_constraints(df))
    return result.select("column", "rule", "metric", "constraint_status", "check_status")


def verify_new_partitions(spark: SparkSession, root: str) -> DataFrame:
    """First-half-year constraints verified on each later ingest date alone, in one grouped scan."""
    df = bronze(spark, root)
    later = df.where(F.col("month") >= 7)
    result = C.verify(later, _first_half_constraints(df), group_cols=INGEST_DATE)
    return result.select(*INGEST_DATE, "column", "rule", "metric", "constraint_status")


def analyze_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics needed by the bronze table's suggested constraints, as its profile measured them."""
    return M.analysis_from_suggestions(*_suggestions(bronze(spark, root)))


def verify_several_checks(spark: SparkSession, root: str) -> DataFrame:
    """First-half-year constraints in three checks (ingest date, payload, completeness), verified in one scan."""
    df = bronze(spark, root)
    found = _first_half_constraints(df)
    result = C.verify_checks(df, [
        C.Check("Error", "ingest date", tuple(k for k in found if k.column in INGEST_DATE)),
        C.Check("Warning", "payload", tuple(k for k in found if k.column not in INGEST_DATE)),
        C.Check("Error", "completeness", tuple(k for k in found if k.rule in ("complete", "retain_completeness"))),
    ])
    return result.select("check", "check_level", "check_status", "column", "rule", "metric", "constraint_status")


# ---------------------------------------------------------------- quality runs

def run_quality(df: DataFrame, table_id: TableId, root: str, run_ts: datetime | None = None,
                checks: list[C.Constraint] | None = None, rules=S.RULES) -> DataFrame:
    """Suggest, verify and analyze ``df``; append the three results under the run's partitions.

    ``run_ts`` is read from the clock once when not given.  A call with the run
    time of an earlier one, to the second, repeats that run: it adds the results
    that are missing and nothing twice.  Without ``checks``
    the suggested constraints are verified on the data that suggested them,
    using the metrics the profile already measured (two scans in all);
    with ``checks`` those constraints are verified and analyzed in one more scan.
    ``rules`` names the suggestion rules to apply.
    Returns the verification rows with their run columns.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    _, verification = _append_run(df, table_id, root, run_ts, checks, rules)
    return verification.select(*CHECK_RESULT).withColumns(run_columns(table_id, run_ts))


def _append_run(df: DataFrame, table_id: TableId, root: str, run_ts: datetime, checks, rules
                ) -> tuple[DataFrame, DataFrame]:
    """Compute one run's suggestions and check results, append all three result tables, and return those two."""
    sugg, prof = _suggestions(df, rules=rules)
    catalog = suggestion_catalog_of(sugg, table_id)
    if checks is None:
        verification = C.check_results(sugg)
        analysis = M.analysis_from_suggestions(sugg, prof)
    else:
        verification = C.verify(df, checks)
        analysis = M.analyze(df, checks)
    write_results(catalog, root, "suggestion", table_id, run_ts)
    write_results(verification.select(*CHECK_RESULT), root, "check", table_id, run_ts)
    write_results(analysis, root, "metric", table_id, run_ts)
    return sugg, verification


def measured_load(query: StreamingQuery, table_id: TableId, root: str, run_ts: datetime) -> None:
    """Wait for a bronze load and add its new rows' size and completeness to the metrics below ``root``, unless it had none."""
    found = load_metrics(run_to_end(query))
    if found:
        metrics = SparkSession.active().createDataFrame(found, "entity string, instance string, name string, value double")
        write_results(metrics, root, "metric", table_id, run_ts)


def stored_run_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored below ``root`` per quality run, told apart to the second: run_time, result, rows.

    A result without rows counts 0 when its run stored another.
    """
    names = {"suggestion": "suggestions", "check": "checks", "metric": "metrics"}
    stored = None
    for kind, name in names.items():
        files = read_if_present(spark, f"{root.rstrip('/')}/{RESULT_FOLDERS[kind]}")
        if files is not None:
            rows = files.select(F.lit(name).alias("result"), F.col("_metadata.file_name").alias("file"))
            stored = stored.union(rows) if stored else rows
    if stored is None:
        return spark.createDataFrame([], "run_time string, result string, rows long")
    time = F.to_timestamp(F.regexp_extract("file", r"^run-(\d{8}T\d{6})\.", 1), "yyyyMMdd'T'HHmmss")
    counts = [F.struct(F.lit(name).alias("result"), F.count_if(F.col("result") == name).alias("rows")) for name in names.values()]
    runs = stored.where(F.col("file").startswith("run-")).groupBy(F.date_format(time, "yyyy-MM-dd HH:mm:ss").alias("run_time"))
    return runs.agg(F.array(*counts).alias("counts")).select("run_time", F.inline("counts"))


def quality_run(spark: SparkSession, root: str) -> DataFrame:
    """The quality job on the whole bronze table, results appended under a new run folder."""
    return check_table(spark, f"{root}/bronze_cases.parquet", DAILYCASES_ID, work_dir(spark, "quality-run"))


def check_table(spark: SparkSession, location: str, table_id: TableId, root: str, run_ts: datetime | None = None,
                rules=S.RULES, format: str = "parquet") -> DataFrame:
    """Entry point: run the quality job on the table stored at ``location``; results go below ``root``."""
    return run_quality(read_table(spark, location, format), table_id, root, run_ts, rules=rules)


def check_table_as_text(spark: SparkSession, location: str, table_id: TableId, root: str,
                        run_ts: datetime | None = None, rules=S.RULES, format: str = "parquet") -> DataFrame:
    """The job of :func:`check_table` on the table as a CSV feed would deliver it, every value as text.

    Returns one row per constraint: column, rule, its type or bound, metric and statuses.
    """
    table = read_table(spark, location, format)
    text = table.select(*[col(c).cast("string").alias(c) for c in table.columns])
    sugg, verification = _append_run(text, table_id, root, run_ts or datetime.now(timezone.utc), None, rules)
    return sugg.select("column", "rule", "data_type", "bound").join(
        verification.select("column", "rule", "metric", "constraint_status", "check_status"), ["column", "rule"])


def events_quality_run(spark: SparkSession, root: str) -> DataFrame:
    """The quality job on the events table with every value as text."""
    return check_table_as_text(spark, f"{root}/events.parquet", EVENTS_ID, work_dir(spark, "events-quality-run"))


def run_quality_per_partition(df: DataFrame, table_id: TableId, root: str,
                              run_ts: datetime | None = None, group_cols=INGEST_DATE) -> DataFrame:
    """The quality job on every ingest-date partition of ``df`` at once.

    Profiles, suggestions and checks are grouped by the partition columns, so
    all partitions are handled by the same few distributed scans.  Each
    partition is written under its own run identity: the table name followed
    by ``@yyyy-MM-dd``.
    """
    g = list(group_cols)
    run_ts = run_ts or datetime.now(timezone.utc)
    sugg, prof = _suggestions(df, g)
    date = F.make_date(*[F.col(c) for c in g])
    table = F.concat(F.lit(table_id.table + "@"), F.date_format(date, "yyyy-MM-dd"))
    runs = dict(run_columns(table_id, run_ts))
    runs["table"] = table
    catalog = S.suggestion_catalog(sugg, table_id, g, table=table)
    verification = C.check_results(sugg, g)
    analysis = M.analysis_from_suggestions(sugg, prof, g)
    payload = {
        "suggestion": ["column", "constraint", "constraint_code", "suggestion_hash_key", "enable",
                       "table_hash_key"],
        "check": ["check", "check_level", "check_status", "constraint", "constraint_status",
                  "constraint_message"],
        "metric": ["entity", "instance", "name", "value"],
    }
    for kind, frame in (("suggestion", catalog), ("check", verification), ("metric", analysis)):
        rows = frame.withColumns(runs).select(*payload[kind], *RUN_COLUMNS)
        append_partitioned(rows, f"{root.rstrip('/')}/{RESULT_FOLDERS[kind]}", list(RUN_COLUMNS), clustered=True)
    return verification.select(date.alias("ingest_date"), *payload["check"])


def quality_run_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """The quality job run separately on each ingest date of the bronze table."""
    out = work_dir(spark, "quality-run-per-partition")
    return run_quality_per_partition(bronze(spark, root), DAILYCASES_ID, out)


def stored_checks(suggestions: DataFrame, table_id: TableId) -> DataFrame:
    """Enabled constraints of the identity's newest suggestion run: (suggestion_hash_key, constraint_code)."""
    mine = suggestions.where((F.col("team") == table_id.team) & (F.col("dataset") == table_id.dataset)
                             & (F.col("table") == table_id.table))
    return latest_run(mine).where(F.col("enable") == "Y").select(
        "suggestion_hash_key", "constraint_code").distinct()


def read_stored_checks(stored: DataFrame) -> tuple[list[C.Constraint], DataFrame]:
    """The constraints of stored code, and (idx, suggestion_hash_key, constraint_code, column) pointing at them.

    The stored set is one run's enabled suggestions, at most six per column, so
    it is collected to build aggregates from it.
    """
    pairs = stored.orderBy("suggestion_hash_key", "constraint_code").collect()
    found = [C.parse_constraint_code(r["constraint_code"]) or C.Constraint("", C.UNREADABLE, values=(r["constraint_code"],))
             for r in pairs]
    constraints = list(dict.fromkeys(found))
    keyed = stored.sparkSession.createDataFrame(
        [(constraints.index(k), r["suggestion_hash_key"], r["constraint_code"], k.column or None)
         for r, k in zip(pairs, found)],
        "idx int, suggestion_hash_key string, constraint_code string, column string")
    return constraints, keyed


def verify_stored_checks(df: DataFrame, stored: DataFrame, table_id: TableId, root: str,
                         run_ts: datetime | None = None) -> DataFrame:
    """Verify ``df`` against stored constraint code, one aggregate scan; append the check results.

    Code that cannot be read and columns missing from ``df`` give a null metric and a failure.
    """
    constraints, keyed = read_stored_checks(stored)
    results = C.verify(df, constraints)
    write_results(results.select("check", "check_level", "check_status", "constraint", "constraint_status",
                                 "constraint_message"), root, "check", table_id, run_ts or datetime.now(timezone.utc))
    return keyed.join(results.drop("column"), "idx").select(
        "suggestion_hash_key", "constraint_code", "column", "metric", "constraint_status")


def _stored(spark: SparkSession, root: str) -> tuple[list[C.Constraint], DataFrame]:
    return read_stored_checks(stored_checks(lake_table(spark, root, "suggestion_history"), DAILYCASES_ID))


def stored_checks_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Every ingest date of bronze verified alone against the stored constraints, in one grouped scan."""
    constraints, keyed = _stored(spark, root)
    results = C.verify(bronze(spark, root), constraints, INGEST_DATE)
    return keyed.join(results.drop("column"), "idx").select(
        *INGEST_DATE, "suggestion_hash_key", "constraint_code", "column", "metric", "constraint_status", "check_status")


def rows_breaking(df: DataFrame, constraints: list[C.Constraint], keyed: DataFrame) -> DataFrame:
    """Rows of ``df`` that break a constraint asked of every row, with the keys of those they break in ``broken``."""
    keys: dict[int, list[str]] = {}
    for r in keyed.collect():
        keys.setdefault(r["idx"], []).append(r["suggestion_hash_key"])
    tests = [F.when(k.broken(df.schema), F.array(*map(F.lit, keys[i]))).otherwise(F.array().cast("array<string>"))
             for i, k in enumerate(constraints) if k.column in df.columns and k.rule not in C.BOUNDED_RULES]
    broken = F.array_sort(F.array_distinct(F.concat(F.array().cast("array<string>"), *tests)))
    return df.withColumn("broken", broken).where(F.size("broken") > 0)


def rows_breaking_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows that break a stored constraint, with the constraints they break."""
    return rows_breaking(bronze(spark, root), *_stored(spark, root))


def verify_growing(df: DataFrame, constraints: list[C.Constraint], totals_root: str) -> DataFrame:
    """Every constraint verified on all rows up to each ingest date: (date, idx, rows_to_date, metric, status).

    Counts are carried in the table at ``totals_root``, so a later call reads only the dates that came since.
    """
    if not constraints:
        return C.verify(df, [], INGEST_DATE).select(*INGEST_DATE, "idx", F.lit(0).cast("bigint").alias("rows_to_date"),
                                                    "metric", "constraint_status")

    def daily(rows: DataFrame) -> DataFrame:
        counts = [k.counts(rows.schema) for k in constraints]
        aggs = [c.alias(f"__{name}{i}") for i, pair in enumerate(counts) for name, c in zip(("met", "asked"), pair)]
        entries = [F.struct(F.lit(i).alias("idx"), F.col("rows_to_date"), F.col(f"__met{i}").alias("met"),
                            F.col(f"__asked{i}").alias("asked")) for i in range(len(constraints))]
        return rows.groupBy(*INGEST_DATE).agg(F.count(F.lit(1)).alias("rows_to_date"), *aggs).select(
            *INGEST_DATE, F.inline(F.array(*entries)))

    totals = carry_totals(df, totals_root, INGEST_DATE, "idx", daily)
    # A share is at most 1, so "equals 1" and "at least the bound" are one comparison.
    bounds = F.array(*[F.lit(float(k.bound if k.rule in C.BOUNDED_RULES else 1.0)) for k in constraints])
    metric = F.try_divide("met", "asked")
    ok = F.coalesce(metric >= F.get(bounds, F.col("idx")), F.lit(False))
    return totals.select(*INGEST_DATE, "idx", "rows_to_date", metric.alias("metric"),
                         F.when(ok, "Success").otherwise("Failure").alias("constraint_status"))


def verify_growing_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored constraints verified on the bronze table as it stood after each ingest date, from carried counts."""
    constraints, keyed = _stored(spark, root)
    results = verify_growing(bronze(spark, root), constraints, work_dir(spark, "constraint-totals"))
    return keyed.join(results, "idx").select(*INGEST_DATE, "suggestion_hash_key", "constraint_code", "rows_to_date",
                                             "metric", "constraint_status")


def quality_run_with_stored_checks(spark: SparkSession, root: str) -> DataFrame:
    """Verify bronze against the enabled constraints of its identity's newest stored suggestion run."""
    out = work_dir(spark, "stored-checks")
    stored = stored_checks(lake_table(spark, root, "suggestion_history"), DAILYCASES_ID)
    return verify_stored_checks(bronze(spark, root), stored, DAILYCASES_ID, out)
