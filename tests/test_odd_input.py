"""Input that source files and payloads may hold though the sample tables don't; all of it made up here."""

import json

import pytest
from pyspark.sql import functions as F

from lakeward.functions.json import is_json_object
from lakeward.functions.text import csv_fields
from lakeward.operators import checks


@pytest.mark.parametrize("line,want", [
    ('"' + "x," * 150_000 + '",b', ["x," * 150_000, "b"]),
    ('"a"b,c', ["ab", "c"]),
    ('"a""b","",d', ['a"b', None, "d"]),
    ('"open,b', ['"open', "b"]),
    (',"",', [None, None, None]),
])
def test_csv_fields_of_any_length_and_shape(spark, line, want):
    assert spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0] == want


@pytest.mark.parametrize("text,want", [
    ('{"a":1}', True), (' {"a":{"b":[1,2]}} \n', True), ("{}", True), ('{"a":1}{"b":2}', False), ('{"a":1} x }', False),
    ('{"a":1},{"b":2}', False), ("[1]", False), ("1", False), ("null", False), ("", False), ('{"a":1}]', False), ("{", False), (None, False),
])
def test_one_whole_json_object(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t"))).first()[0] is want


def test_verification_without_constraints_and_of_unknown_types(spark):
    df = spark.createDataFrame([("x", 1), ("2.5", 2)], "a string, b int")
    assert checks.verify(df, []).collect() == []
    kinds = [checks.Constraint("a", "retain_type", data_type=t) for t in ("Numeric", "Unheard")] + [checks.Constraint("b", "retain_type", data_type="Numeric")]
    got = checks.verify(df, kinds)
    assert [(r.metric, r.constraint_status) for r in got.collect()] == [(0.5, "Failure"), (0.0, "Failure"), (1.0, "Success")]
    assert checks.verify(df, []).columns == got.columns
