from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.runs import TableId
from lakeward.plans import quality as q
from lakeward.session import lake_table, work_dir
from lakeward.sources.files import read_results


def test_quality_run_writes_three_results(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = work_dir(spark, "test-quality-run")
    df = lake_table(spark, root, "bronze_cases")
    run_ts = datetime(2022, 1, 5, 9, 7, 59)
    checks = q.run_quality(df, TableId("epi", "surveillance", "dailycases"), out, run_ts).collect()
    suggested = q.suggest_constraints(spark, root).count()
    assert len(checks) == suggested
    assert all(r.constraint_status == "Success" and r.check_status == "Success" for r in checks)
    assert {(r.year, r.month, r.day, r.hour, r.min) for r in checks} == {("2022", "01", "05", "09", "07")}
    text = T.StructType([T.StructField("column", T.StringType()), T.StructField("suggestion_hash_key", T.StringType())])
    cat = read_results(spark, out, "suggestion", text).collect()
    assert len(cat) == suggested
    assert {r.month for r in cat} == {"01"}
    keys = sorted(int(r.suggestion_hash_key.rsplit("##", 1)[1]) for r in cat)
    assert keys == list(range(1, suggested + 1))
    metrics = read_results(spark, out, "metric", T.StructType([T.StructField("name", T.StringType()),
                                                               T.StructField("value", T.DoubleType())]))
    assert metrics.where("name = 'Size'").collect()[0].value == df.count()
    assert read_results(spark, out, "check", T.StructType([T.StructField("check", T.StringType())])).count() == \
        suggested


def test_per_partition_run_matches_per_date_suggestions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = q.quality_run_per_partition(spark, root)
    per_date = {(r.ingest_date.year, r.ingest_date.month, r.ingest_date.day): r["count"]
                for r in out.groupBy("ingest_date").count().collect()}
    assert out.where("constraint_status <> 'Success' OR check_status <> 'Success'").count() == 0
    df = lake_table(spark, root, "bronze_cases")
    sample = sorted(per_date)[:3]
    for y, m, d in sample:
        one = df.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
        sugg, _ = q._suggestions(one)
        assert sugg.count() == per_date[(y, m, d)]


def test_stored_checks_agree_with_metrics(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    res = {(r.constraint_code): r for r in q.quality_run_with_stored_checks(spark, root).collect()}
    completeness = {r.column: r.completeness for r in q.column_completeness(spark, root).collect()}
    bronze_cols = set(lake_table(spark, root, "bronze_cases").columns)
    for code, r in res.items():
        if r.column not in bronze_cols:
            assert r.metric is None and r.constraint_status == "Failure"
        elif code.startswith(".isComplete("):
            assert r.metric == completeness[r.column]
            assert (r.constraint_status == "Success") == (r.metric == 1.0)
        elif code.startswith(".hasCompleteness("):
            assert r.metric == completeness[r.column]


def test_per_partition_catalog_keys_carry_the_partition(spark):
    from lakeward.plans.quality import run_quality_per_partition
    # Made-up rows on two ingest dates; column names hold a '#'.
    rows = [("v", "1", 2021, 1, 1), ("v", "2", 2021, 1, 1), ("w", "3", 2021, 1, 2)]
    df = spark.createDataFrame(rows, "`a#b` string, c string, year int, month int, day int")
    out = work_dir(spark, "test-per-partition")
    run_quality_per_partition(df, TableId("t", "d", "x"), out, datetime(2022, 1, 5, 9, 7)).collect()
    schema = T.StructType([T.StructField("column", T.StringType()), T.StructField("suggestion_hash_key", T.StringType()),
                           T.StructField("table_hash_key", T.StringType())])
    cat = read_results(spark, out, "suggestion", schema).collect()
    assert {r.table for r in cat} == {"x@2021-01-01", "x@2021-01-02"}
    for r in cat:
        assert r.suggestion_hash_key.startswith(f"##t##d##{r.table}##{r.column}##")
        assert r.table_hash_key == f"t-d-{r.table}"


def test_stored_checks_append_results_under_the_run(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = work_dir(spark, "test-stored-checks")
    stored = q.stored_checks(lake_table(spark, root, "suggestion_history"), q.DAILYCASES_ID)
    result = q.verify_stored_checks(lake_table(spark, root, "bronze_cases"), stored, q.DAILYCASES_ID, out,
                                    datetime(2022, 3, 4, 5, 6))
    n = result.count()
    written = read_results(spark, out, "check", T.StructType([T.StructField("constraint_status", T.StringType())]))
    rows = written.collect()
    readable = sum(1 for r in stored.collect() if q.C.parse_constraint_code(r.constraint_code) is not None)
    assert len(rows) == readable <= n
    assert {(r.team, r.dataset, r.table, r.year, r.month, r.day, r.hour, r.min) for r in rows} == {
        ("epi", "surveillance", "dailycases", "2022", "03", "04", "05", "06")}
