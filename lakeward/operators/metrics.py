"""Quality metrics of a table: size, completeness, distinct counts, compliance, types, numbers.

Metrics that share a scan are computed in one aggregate; the long form
(entity, instance, name, value) is produced with ``inline`` on the aggregate
row, so nothing but the result leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions import patterns as P
from lakeward.operators.checks import Constraint
from lakeward.operators.profile import col

QUARTILES = (0.25, 0.5, 0.75)
# Accuracy of percentile_approx: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10000


def size(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("size"))


def distinctness(df: DataFrame, column_sets: list[tuple[str, ...]]) -> DataFrame:
    """Per column set: rows not all null, exact distinct tuples among them, and their ratio.

    Every set is unpivoted into (set, tuple) and counted with one grouped
    aggregate; the partial aggregation before the shuffle folds repeated
    tuples, so hot values cost one row per task.  Nulls equal nulls.
    """
    entries = []
    for cols in column_sets:
        key = F.array(*[col(c).cast("string") for c in cols])
        all_null = F.lit(True)
        for c in cols:
            all_null = all_null & col(c).isNull()
        entries.append(F.struct(F.lit(",".join(cols)).alias("columns"), key.alias("key"),
                                (~all_null).alias("keep")))
    tuples = df.select(F.inline(F.array(*entries))).where("keep")
    counts = tuples.groupBy("columns", "key").agg(F.count(F.lit(1)).alias("c"))
    per_set = counts.groupBy("columns").agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct"))
    sets = df.sparkSession.createDataFrame([(",".join(s),) for s in column_sets], "columns string")
    return sets.join(per_set, "columns", "left").select(
        "columns",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        F.try_divide(F.col("distinct"), F.col("rows")).alias("distinctness"),
    )


def compliance(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Per named predicate: complying rows (a null predicate does not comply) and their share."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(F.coalesce(p, F.lit(False))).alias(f"__p{i}") for i, p in enumerate(predicates.values())]
    entries = [F.struct(F.lit(name).alias("name"), F.col(f"__p{i}").alias("complying"))
               for i, name in enumerate(predicates)]
    return df.agg(*aggs).select(F.inline(F.array(*entries)), F.col("__n")).select(
        "name", "complying", F.try_divide(F.col("complying"), F.col("__n")).alias("compliance"))


def numeric_text(c: Column) -> Column:
    """The value of numeric text as a double; null for other text."""
    return F.when(P.is_fractional(c), c.try_cast("double"))


def quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """Approximate first quartile, median and third quartile of each column's numeric readings."""
    aggs = []
    for i, c in enumerate(columns):
        r = P.numeric_reading(col(c), df.schema[c].dataType)
        aggs.append(F.percentile_approx(r, list(QUARTILES), QUANTILE_ACCURACY).alias(f"__q{i}"))
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"__q{i}")[0].alias("q1"),
                        F.col(f"__q{i}")[1].alias("median"), F.col(f"__q{i}")[2].alias("q3"))
               for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def analyze(df: DataFrame, constraints: list[Constraint]) -> DataFrame:
    """Size plus every metric the constraints need, once each, in long form; null metrics dropped."""
    seen = {}
    for k in constraints:
        key = (k.metric_instance(), k.metric_name())
        if key not in seen:
            seen[key] = k
    aggs = [F.count(F.lit(1)).cast("double").alias("__size")]
    aggs += [k.metric(df.schema).alias(f"__m{i}") for i, k in enumerate(seen.values())]
    entries = [F.struct(F.lit("Dataset").alias("entity"), F.lit("*").alias("instance"),
                        F.lit("Size").alias("name"), F.col("__size").alias("value"))]
    entries += [F.struct(F.lit("Column").alias("entity"), F.lit(inst).alias("instance"),
                         F.lit(name).alias("name"), F.col(f"__m{i}").alias("value"))
                for i, (inst, name) in enumerate(seen)]
    return df.agg(*aggs).select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())


def analysis_from_suggestions(suggestions: DataFrame, prof: DataFrame, group_cols=()) -> DataFrame:
    """The metrics of :func:`analyze` for suggestions made on the same rows, from their measured metrics."""
    g = list(group_cols)
    c = F.col("column")
    rule = F.col("rule")
    instance = (F.when(rule == "categorical_range", F.concat(c, F.lit(" contained in")))
                .when(rule == "fractional_categorical_range", F.concat(c, F.lit(" contained in top values")))
                .when(rule == "non_negative", F.concat(c, F.lit(" is non-negative")))
                .otherwise(c))
    name = (F.when(rule.isin("complete", "retain_completeness"), F.lit("Completeness"))
            .when(rule == "retain_type", F.lit("DataType")).otherwise(F.lit("Compliance")))
    per_rule = suggestions.select(*g, F.lit("Column").alias("entity"), instance.alias("instance"),
                                  name.alias("name"), F.col("metric").alias("value"))
    sizes = prof.groupBy(*g).agg(F.max("n").cast("double").alias("value")).select(
        *g, F.lit("Dataset").alias("entity"), F.lit("*").alias("instance"), F.lit("Size").alias("name"), "value")
    return sizes.unionByName(per_rule).dropDuplicates(g + ["entity", "instance", "name"]).where(
        F.col("value").isNotNull())
