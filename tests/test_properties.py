"""Properties of suggestion and verification over generated small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeward.operators import checks as C
from lakeward.operators.profile import profile
from lakeward.operators.suggest import suggest
from lakeward.plans import ingest as i
from tests.oracle import rows_of_spark

VALUES = st.one_of(st.none(), st.sampled_from(["", " ", "0", "7", "-3", "1.5", "1e3", "true", "false", "n/a",
                                               "A", "b", "é", "12.0"]),
                   st.integers(-50, 500).map(str))
TABLES = st.lists(st.tuples(VALUES, VALUES, st.sampled_from(["x", "y", "z"]), st.integers(0, 9)),
                  min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(TABLES)
def test_suggestions_hold_on_their_own_input(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string, d int")
    prof, hist = profile(df)
    sugg = suggest(prof, hist)
    measured = {(r.column, r.rule): r.metric for r in sugg.collect()}
    results = C.verify(df, C.constraints_of(sugg)).collect()
    assert all(r.constraint_status == "Success" for r in results)
    for r in results:
        assert abs(r.metric - measured[(r.column, r.rule)]) < 1e-12


@SETTINGS
@given(TABLES, st.integers(1, 7))
def test_suggestions_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "a string, b string, c string, d int")
    one = rows_of_spark(suggest(*profile(df.coalesce(1))))
    many = rows_of_spark(suggest(*profile(df.repartition(parts))))
    assert one == many


def test_file_to_bronze_equals_csv_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    bronze = i.file_to_bronze(spark, root)
    assert set(bronze.select("year", "month", "day").distinct().collect()[0]) == {2021, 12, 31}
    cols = sorted(c for c in bronze.columns if c not in ("year", "month", "day"))
    got = rows_of_spark(bronze.select(*cols))
    want = rows_of_spark(i.csv_lines_to_rows(spark, root).select(*cols))
    assert got == want


def test_land_raw_keeps_each_record_of_the_stream(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = i.land_raw_records(spark, root).collect()
    src = spark.read.parquet(f"{root}/stream_records.parquet").where(F.col("stream_name") == "dailycases-stream")
    assert sorted(r.data for r in raw) == sorted(bytes(r.data).decode("utf-8", "replace") for r in src.collect())
    assert {r.feed for r in raw} == {"dailycases"}


FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"é\t') + ["x"]), max_size=6)


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(FIELD_TEXT, min_size=1, max_size=6))
def test_csv_tokenizer_matches_python_csv(spark, fields):
    import csv
    import io

    from lakeward.functions.text import csv_fields
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    line = buf.getvalue()
    if line == "":
        return
    want = [f if f != "" else None for f in next(csv.reader(io.StringIO(line)))]
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f")).first().f
    assert got == want, line


JSONISH = st.lists(st.sampled_from(['{', '}', '[', ']', '"a"', '"b"', ':', ',', '1', '-2.5', 'true', 'null', ' ',
                                    '\n', 'x']), max_size=12).map("".join)


def _python_object(text):
    import json
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(JSONISH, min_size=1, max_size=20))
def test_json_object_predicate_matches_python(spark, texts):
    from lakeward.functions.json import is_json_object
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(is_json_object(F.col("t")).alias("ok")).collect()]
    assert got == [_python_object(t) for t in texts]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["f1", "f2", "big"]), st.integers(1, 10_000)), min_size=1, max_size=300,
                unique=True), st.integers(1, 9))
def test_global_numbering_is_gap_free(spark, rows, parts):
    from lakeward.operators.lines import number_rows
    df = spark.createDataFrame(rows, "file_key string, line_no bigint").repartition(parts)
    got = [(r.file_key, r.line_no, r.ordinal) for r in number_rows(df, ["file_key", "line_no"]).collect()]
    want = [(k, n, i + 1) for i, (k, n) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda x: x[2]) == want


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(VALUES, st.integers(1, 3), st.integers(1, 4)), min_size=1, max_size=80))
def test_merged_states_equal_whole_table(spark, rows):
    import math

    from lakeward.operators.profile import column_stats
    from lakeward.operators.states import merge_states, metric_states
    df = spark.createDataFrame([(v, 2021, m, d) for v, m, d in rows], "v string, year int, month int, day int")
    merged = {r.column: r for r in merge_states(metric_states(df, ["year", "month", "day"])).collect()}
    whole = {r.column: r for r in column_stats(df.select("v"), families=frozenset({"numeric", "summary"})).collect()}
    m, w = merged["v"], whole["v"]
    assert (m.size, m.numeric_count) == (w.n, w.num_count)
    assert m.completeness == w.completeness
    assert (m.min, m.max) == (w.num_min, w.num_max)
    for a, b in ((m.mean, w.num_mean), (m.stddev, w.num_stddev)):
        assert (a is None) == (b is None)
        if a is not None:
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


CLASS_TEXT = st.text(alphabet=st.sampled_from(list("0123456789+-.eE tfrualsx\n")), max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), CLASS_TEXT), min_size=1, max_size=30))
def test_value_classes_match_python_regex(spark, values):
    import re

    from lakeward.functions.patterns import value_class

    def model(v):
        if v is None:
            return "null"
        if re.fullmatch(r"[+-]?[0-9]+", v):
            return "integral"
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            return "fractional"
        if v in ("true", "false"):
            return "boolean"
        return "string"
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.k for r in df.select(value_class(F.col("v")).alias("k")).collect()]
    assert got == [model(v) for v in values]
