"""Constraints, checks, verification and analysis.

A constraint is a metric plus a pass rule.  Verification compiles every
constraint's metric into one aggregate (optionally grouped, for example by
ingest date), so a whole check costs one scan; results are built from the
aggregate row with ``inline`` and never raise.  Metric and pass definitions:

* complete / retain_completeness: non-null rows / rows (empty text is present)
* retain_type: share of non-null values in the type's class (integral text is also fractional)
* categorical ranges: share of rows that are null or exactly one of the values
* non_negative: share of rows that are null or numeric with value >= 0
* complete, retain_type, categorical_range and non_negative pass at 1, the
  two bounded rules at ``metric >= bound``; a null metric fails.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions import patterns as P
from lakeward.operators.profile import col

BOUNDED_RULES = ("retain_completeness", "fractional_categorical_range")
# Rule of constraint code that cannot be read: its metric is null, so it always fails.
UNREADABLE = "unreadable"
CHECK_NAME = "data constraints"
CHECK_LEVEL = "Error"


@dataclass(frozen=True)
class Constraint:
    column: str
    rule: str
    bound: float | None = None
    data_type: str | None = None
    values: tuple[str, ...] | None = None

    def metric_name(self) -> str:
        return {"complete": "Completeness", "retain_completeness": "Completeness",
                "retain_type": "DataType"}.get(self.rule, "Compliance")

    def metric_instance(self) -> str:
        if self.rule == "categorical_range":
            return f"{self.column} contained in"
        if self.rule == "fractional_categorical_range":
            return f"{self.column} contained in top values"
        if self.rule == "non_negative":
            return f"{self.column} is non-negative"
        return self.column

    def conforms(self, schema: T.StructType) -> Column:
        """Whether a row's non-null value is one the constraint allows."""
        dtype = schema[self.column].dataType
        c = col(self.column)
        if self.rule in ("complete", "retain_completeness"):
            return F.lit(True)
        if self.rule == "retain_type":
            return P.conforms(c, self.data_type, dtype)
        if self.rule in ("categorical_range", "fractional_categorical_range"):
            text = c if isinstance(dtype, T.StringType) else c.cast("string")
            return text.isin(*(self.values or ()))
        if self.rule == "non_negative":
            return F.coalesce(P.numeric_reading(c, dtype) >= 0, F.lit(False))
        raise ValueError(f"unknown rule {self.rule}")

    def broken(self, schema: T.StructType) -> Column:
        """Whether a single row breaks the constraint: a missing value for ``complete``, else one not allowed."""
        c = col(self.column)
        return c.isNull() if self.rule == "complete" else c.isNotNull() & ~self.conforms(schema)

    def counts(self, schema: T.StructType) -> tuple[Column, Column]:
        """Aggregates over rows of ``schema``: rows that meet the constraint, and rows it is asked of.

        Both are null when the column is missing.  They add up over parts of a table.
        """
        if self.column not in schema.fieldNames():
            return F.lit(None).cast("bigint"), F.lit(None).cast("bigint")
        c = col(self.column)
        n = F.count(F.lit(1))
        if self.rule in ("complete", "retain_completeness"):
            return F.count(c), n
        if self.rule == "retain_type":
            return F.count_if(c.isNotNull() & self.conforms(schema)), F.count(c)
        return F.count_if(c.isNull() | self.conforms(schema)), n

    def metric(self, schema: T.StructType) -> Column:
        """The constraint's metric as an aggregate expression over rows of ``schema``."""
        return F.try_divide(*self.counts(schema))

    def passes(self, metric: Column) -> Column:
        if self.rule in BOUNDED_RULES:
            return metric >= F.lit(self.bound)
        return metric == F.lit(1.0)

    def text(self) -> str:
        """Constraint text of a verification result."""
        c = self.column
        if self.rule == UNREADABLE:
            return self.values[0]
        if self.rule in ("complete", "retain_completeness"):
            return f"CompletenessConstraint(Completeness({c},None))"
        if self.rule == "retain_type":
            return f"AnalysisBasedConstraint(DataType({c},None),<function1>,Some(<function1>),None)"
        if self.rule == "non_negative":
            return (f"ComplianceConstraint(Compliance({c} is non-negative,"
                    f"COALESCE(CAST({c} AS DECIMAL(20,10)), 0.0) >= 0,None))")
        listed = ",".join("'" + v.replace("'", "''") + "'" for v in (self.values or ()))
        return (f"ComplianceConstraint(Compliance({self.metric_instance()},"
                f"`{c}` IS NULL OR `{c}` IN ({listed}),None))")


@dataclass(frozen=True)
class Check:
    level: str = CHECK_LEVEL
    description: str = CHECK_NAME
    constraints: tuple[Constraint, ...] = ()


def required_metrics(checks: list[Check]) -> list[tuple[str, str]]:
    """(instance, metric name) pairs the checks need, each once, in first-use order."""
    seen: dict[tuple[str, str], None] = {}
    for check in checks:
        for k in check.constraints:
            seen.setdefault((k.metric_instance(), k.metric_name()), None)
    return list(seen)


def constraints_from_rows(rows) -> list[Constraint]:
    """Constraints from collected suggestion rows (column, rule, bound, data_type, values)."""
    return [Constraint(r["column"], r["rule"], r["bound"], r["data_type"],
                       tuple(r["values"]) if r["values"] is not None else None) for r in rows]


def constraints_of(suggestions: DataFrame) -> list[Constraint]:
    """Collect a table's suggested constraints: at most six per column, ordered by column and rule."""
    rows = suggestions.orderBy("column", "rule_order").select("column", "rule", "bound", "data_type",
                                                               "values").collect()
    return constraints_from_rows(rows)


# Parsers of constraint code text back into constraints.
_STRING = r'"((?:[^"\\]|\\.)*)"'
_ANY_STRING = r'"(?:[^"\\]|\\.)*"'
_BOUND = r',\s*_\s*>=\s*([0-9.eE+-]+)'
_CODE_PATTERNS = [
    ("complete", re.compile(r'\A\.isComplete\(' + _STRING + r'\)\Z')),
    ("retain_completeness", re.compile(r'\A\.hasCompleteness\(' + _STRING + _BOUND)),
    ("retain_type", re.compile(r'\A\.hasDataType\(' + _STRING + r',\s*ConstrainableDataTypes\.(\w+)\)\Z')),
    ("non_negative", re.compile(r'\A\.isNonNegative\(' + _STRING + r'\)\Z')),
    ("range", re.compile(r'\A\.isContainedIn\(' + _STRING + r',\s*Array\(((?:\s*' + _ANY_STRING
                         + r'\s*,?)*)\)(?:' + _BOUND + r'[\s\S]*)?\)\Z')),
]


def _unescape(s: str) -> str:
    return re.sub(r"\\(.)", r"\1", s)


def parse_constraint_code(code: str) -> Constraint | None:
    """Read constraint code text such as ``.isComplete("c")``; None when not understood."""
    for rule, pattern in _CODE_PATTERNS:
        m = pattern.match(code.strip())
        if not m:
            continue
        column = _unescape(m.group(1))
        if rule == "retain_completeness":
            return Constraint(column, rule, bound=float(m.group(2)))
        if rule == "retain_type":
            return Constraint(column, rule, data_type=m.group(2))
        if rule == "range":
            values = tuple(_unescape(v) for v in re.findall(_STRING, m.group(2)))
            if m.group(3) is not None:
                return Constraint(column, "fractional_categorical_range", bound=float(m.group(3)), values=values)
            return Constraint(column, "categorical_range", values=values)
        return Constraint(column, rule)
    return None


def _results(agg_row_df: DataFrame, constraints: list[Constraint], group_cols, check: Check) -> DataFrame:
    entries = []
    for i, k in enumerate(constraints):
        m = F.col(f"__m{i}")
        ok = F.coalesce(k.passes(m), F.lit(False))
        entries.append(F.struct(
            F.lit(i).alias("idx"), F.lit(k.column).alias("column"), F.lit(k.rule).alias("rule"),
            F.lit(k.text()).alias("constraint"), m.alias("metric"),
            F.when(ok, "Success").otherwise("Failure").alias("constraint_status"),
            F.when(ok, F.lit("")).otherwise(
                F.when(m.isNull(), F.lit("Metric could not be computed"))
                .otherwise(F.format_string("Value: %s does not meet the constraint requirement!",
                                           F.round(m, 4).cast("string")))).alias("constraint_message"),
        ))
    arr = F.array(*entries)
    failed = F.exists(arr, lambda x: x["constraint_status"] == "Failure")
    return agg_row_df.select(
        *group_cols,
        F.lit(check.description).alias("check"), F.lit(check.level).alias("check_level"),
        F.when(failed, F.lit(check.level)).otherwise("Success").alias("check_status"),
        F.inline(arr),
    )


def verify(df: DataFrame, constraints: list[Constraint], group_cols=(), check: Check = Check()) -> DataFrame:
    """Test every constraint on ``df`` (per group if given) in one aggregate.

    Returns one row per (group, constraint): column, rule, constraint text,
    metric, constraint_status, constraint_message, plus check, check_level and
    check_status (the level when any constraint of the group failed).  Without
    constraints there are no rows.
    """
    g = list(group_cols)
    schema = df.schema
    if not constraints:
        # The columns of a result, without rows and without reading the table.
        return verify(df.limit(0), [Constraint("", "complete")], group_cols, check).where(F.lit(False))
    aggs = [k.metric(schema).alias(f"__m{i}") for i, k in enumerate(constraints)]
    wide = df.groupBy(*[col(x) for x in g]).agg(*aggs) if g else df.agg(*aggs)
    return _results(wide, constraints, g, check)


def verify_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Verify any number of checks in one aggregate over ``df``.

    One row per check and constraint in it, as :func:`verify` gives; a check's
    status looks at its own constraints only.  A constraint that belongs to
    several checks is measured once.
    """
    constraints = list(dict.fromkeys(k for check in checks for k in check.constraints))
    measured = verify(df, constraints).drop("check", "check_level", "check_status")
    members = df.sparkSession.createDataFrame(
        [(i, check.description, check.level, constraints.index(k))
         for i, check in enumerate(checks) for k in dict.fromkeys(check.constraints)],
        "__check int, check string, check_level string, idx int")
    # A window over one check's constraints: a few rows per column.
    failed = F.max(F.col("constraint_status") == "Failure").over(Window.partitionBy("__check"))
    return members.join(measured, "idx").withColumn(
        "check_status", F.when(failed, F.col("check_level")).otherwise("Success")).drop("__check", "idx")


def check_results(suggestions: DataFrame, group_cols=(), check: Check = Check()) -> DataFrame:
    """Check-result rows for suggestions verified on the very rows that suggested them.

    Each rule already measured its metric on those rows, with the same
    definition :func:`verify` uses, so no further scan is needed.  The check
    status looks across one group's suggestions, at most six per column.
    """
    g = list(group_cols)
    bounded = F.col("rule").isin(*BOUNDED_RULES)
    m = F.col("metric")
    ok = F.coalesce(F.when(bounded, m >= F.col("bound")).otherwise(m == 1.0), F.lit(False))
    c = F.col("column")
    listed = F.array_join(F.transform("values", lambda v: F.concat(F.lit("'"), F.replace(v, F.lit("'"), F.lit("''")),
                                                                      F.lit("'"))), ",")
    instance = (F.when(F.col("rule") == "categorical_range", F.concat(c, F.lit(" contained in")))
                .otherwise(F.concat(c, F.lit(" contained in top values"))))
    text = (
        F.when(F.col("rule").isin("complete", "retain_completeness"),
               F.concat(F.lit("CompletenessConstraint(Completeness("), c, F.lit(",None))")))
        .when(F.col("rule") == "retain_type",
              F.concat(F.lit("AnalysisBasedConstraint(DataType("), c,
                       F.lit(",None),<function1>,Some(<function1>),None)")))
        .when(F.col("rule") == "non_negative",
              F.concat(F.lit("ComplianceConstraint(Compliance("), c, F.lit(" is non-negative,COALESCE(CAST("), c,
                       F.lit(" AS DECIMAL(20,10)), 0.0) >= 0,None))")))
        .otherwise(F.concat(F.lit("ComplianceConstraint(Compliance("), instance, F.lit(",`"), c,
                            F.lit("` IS NULL OR `"), c, F.lit("` IN ("), listed, F.lit("),None))")))
    )
    rows = suggestions.select(
        *g, "column", "rule", "rule_order", text.alias("constraint"), m.alias("metric"),
        F.when(ok, "Success").otherwise("Failure").alias("constraint_status"),
        F.when(ok, F.lit("")).otherwise(F.format_string(
            "Value: %s does not meet the constraint requirement!", F.round(m, 4).cast("string")))
        .alias("constraint_message"),
    )
    any_failed = F.max((F.col("constraint_status") == "Failure").cast("int")).over(Window.partitionBy(*g))
    rows = rows.withColumn("__f", any_failed)
    return rows.select(
        *g, "column", "rule", "rule_order",
        F.lit(check.description).alias("check"), F.lit(check.level).alias("check_level"),
        F.when(F.col("__f") == 1, F.lit(check.level)).otherwise("Success").alias("check_status"),
        "constraint", "metric", "constraint_status", "constraint_message",
    )
