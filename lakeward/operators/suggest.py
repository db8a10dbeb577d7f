"""Constraint suggestion rules, applied to column profiles as DataFrame operations.

Every rule reads the profile rows (one per group and column) and the exact
histograms of low-cardinality columns, so suggestions for one table or for
every ingest date of it are computed the same distributed way.  The bound of
the two ratio rules is ``max(0, p - 1.96 * sqrt(p (1 - p) / n))`` rounded down
to two decimals in decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.runs import TableId, suggestion_key, table_key

# Suggestion rules in numbering order.
RULES = (
    "complete",
    "retain_completeness",
    "retain_type",
    "categorical_range",
    "fractional_categorical_range",
    "non_negative",
)
# Rules that need the histograms of a profile.
RANGE_RULES = {"categorical_range", "fractional_categorical_range"}
RULE_ORDER = {r: i for i, r in enumerate(RULES)}
SUGGESTION_COLUMNS = ["column", "rule", "bound", "data_type", "values", "metric"]


def floor2(x: Column) -> Column:
    """Round down to two decimals exactly: 0.29 stays 0.29."""
    return (F.floor(x.cast("decimal(38,18)") * 100) / 100).cast("double")


def lower_bound(p: Column, n: Column) -> Column:
    return floor2(F.greatest(F.lit(0.0), p - F.lit(1.96) * F.sqrt(p * (1 - p) / n)))


def _shape(df: DataFrame, group_cols, rule: str, bound=None, data_type=None, values=None, metric=None) -> DataFrame:
    def none(t: str) -> Column:
        return F.lit(None).cast(t)

    return df.select(
        *group_cols, "column", F.lit(rule).alias("rule"),
        (bound if bound is not None else none("double")).alias("bound"),
        (data_type if data_type is not None else none("string")).alias("data_type"),
        (values if values is not None else none("array<string>")).alias("values"),
        (metric if metric is not None else none("double")).alias("metric"),
    )


def suggest(prof: DataFrame, hist: DataFrame, group_cols=(), rules=RULES) -> DataFrame:
    """One row per (group, column, rule) that fires: bound, data_type, values and the rule's metric.

    ``hist`` may be None when ``rules`` holds no range rule.
    """
    g = list(group_cols)
    n, nn = F.col("n"), F.col("non_null")
    p = F.col("completeness")
    is_string = F.col("kind") == "string"
    detected = F.col("detected_type")
    out = []
    if "complete" in rules:
        out.append(_shape(prof.where((n > 0) & (nn == n)), g, "complete", metric=p))
    if "retain_completeness" in rules:
        rows = prof.where((n > 0) & (p > 0.2) & (p < 1))
        out.append(_shape(rows, g, "retain_completeness", bound=lower_bound(p, n), metric=p))
    if "retain_type" in rules:
        rows = prof.where(is_string & detected.isin("Integral", "Fractional", "Boolean"))
        conforming = (F.when(detected == "Integral", F.col("n_integral"))
                      .when(detected == "Fractional", F.col("n_integral") + F.col("n_fractional"))
                      .otherwise(F.col("n_boolean")))
        out.append(_shape(rows, g, "retain_type", data_type=detected,
                          metric=F.try_divide(conforming, nn)))
    ranges = not RANGE_RULES.isdisjoint(rules)
    string_hist = ranges and prof.where((detected == "String") & F.col("has_histogram") & (F.col("distinct_values") > 0))
    if "categorical_range" in rules:
        fires = string_hist.where(F.col("singletons") * 10 <= F.col("distinct_values"))
        vals = (hist.where(F.col("value").isNotNull()).join(fires.select(*g, "column"), g + ["column"], "left_semi")
                .groupBy(*g, "column").agg(F.sort_array(F.collect_list("value")).alias("vals")))
        rows = fires.join(vals, g + ["column"])
        out.append(_shape(rows, g, "categorical_range", values=F.col("vals"),
                          metric=F.try_divide(F.col("null_rows") + nn, n)))
    if "fractional_categorical_range" in rules:
        fires = string_hist.where(F.col("singletons") * 5 <= F.col("distinct_values") * 2)
        ranked = (hist.where(F.col("value").isNotNull())
                  .join(fires.select(*g, "column", "non_null"), g + ["column"]))
        w = (Window.partitionBy(*g, "column").orderBy(F.col("count").desc(), F.col("value").asc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ranked = ranked.withColumn("before", F.sum("count").over(w) - F.col("count"))
        in_top = F.col("before") * 10 < F.col("non_null") * 9
        tops = ranked.groupBy(*g, "column").agg(
            F.sort_array(F.collect_list(F.when(in_top, F.col("value")))).alias("top"),
            F.count_if(in_top).alias("top_n"),
            F.coalesce(F.sum(F.when(in_top, F.col("count"))), F.lit(0)).alias("top_rows"),
            F.count(F.lit(1)).alias("all_n"),
        ).where(F.col("top_n") < F.col("all_n"))
        rows = fires.join(tops, g + ["column"]).withColumn(
            "p", F.try_divide(F.col("null_rows") + F.col("top_rows"), n))
        out.append(_shape(rows, g, "fractional_categorical_range", bound=lower_bound(F.col("p"), n),
                          values=F.col("top"), metric=F.col("p")))
    if "non_negative" in rules:
        numeric = (F.col("kind") == "numeric") | (is_string & detected.isin("Integral", "Fractional"))
        rows = prof.where(numeric & (F.col("num_count") > 0) & (F.col("num_min") >= 0))
        out.append(_shape(rows, g, "non_negative",
                          metric=F.try_divide(n - nn + F.col("n_non_negative"), n)))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    order = F.create_map(*[x for r, i in RULE_ORDER.items() for x in (F.lit(r), F.lit(i))])
    return result.withColumn("rule_order", order[F.col("rule")])


def _scala_string(c: Column) -> Column:
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def constraint_code(column: Column, rule: Column, bound: Column, data_type: Column, values: Column) -> Column:
    """The constraint as code text of the quality library's check builder."""
    c = _scala_string(column)
    b = F.format_string("%.2f", bound)
    array = F.concat(F.lit("Array("), F.array_join(F.transform(values, _scala_string), ", "), F.lit(")"))
    hint = F.concat(F.lit(", _ >= "), b, F.lit(', Some("It should be above '), b, F.lit('!"))'))
    return (
        F.when(rule == "complete", F.concat(F.lit(".isComplete("), c, F.lit(")")))
        .when(rule == "retain_completeness", F.concat(F.lit(".hasCompleteness("), c, hint))
        .when(rule == "retain_type", F.concat(F.lit(".hasDataType("), c, F.lit(", ConstrainableDataTypes."),
                                              data_type, F.lit(")")))
        .when(rule == "categorical_range", F.concat(F.lit(".isContainedIn("), c, F.lit(", "), array, F.lit(")")))
        .when(rule == "fractional_categorical_range",
              F.concat(F.lit(".isContainedIn("), c, F.lit(", "), array, hint))
        .when(rule == "non_negative", F.concat(F.lit(".isNonNegative("), c, F.lit(")")))
    )


def constraint_description(column: Column, rule: Column, bound: Column, data_type: Column,
                           values: Column) -> Column:
    """Readable description of a suggested constraint."""
    c = F.concat(F.lit("'"), column, F.lit("'"))
    listed = F.array_join(F.transform(values, lambda v: F.concat(F.lit("'"), v, F.lit("'"))), ", ")
    missing = F.round((F.lit(1) - bound) * 100).cast("int").cast("string")
    return (
        F.when(rule == "complete", F.concat(c, F.lit(" is not null")))
        .when(rule == "retain_completeness", F.concat(c, F.lit(" has less than "), missing, F.lit("% missing values")))
        .when(rule == "retain_type", F.concat(c, F.lit(" has type "), data_type))
        .when(rule == "categorical_range", F.concat(c, F.lit(" has value range "), listed))
        .when(rule == "fractional_categorical_range",
              F.concat(c, F.lit(" has value range "), listed, F.lit(" for at least "),
                       F.format_string("%.1f", bound * 100), F.lit("% of values")))
        .when(rule == "non_negative", F.concat(c, F.lit(" has no negative values")))
    )


def with_constraint_text(suggestions: DataFrame) -> DataFrame:
    args = [F.col(c) for c in ("column", "rule", "bound", "data_type", "values")]
    return suggestions.withColumns({
        "constraint": constraint_description(*args),
        "constraint_code": constraint_code(*args),
    })


def suggestion_catalog(suggestions: DataFrame, table_id: TableId, group_cols=(), table: Column | None = None
                       ) -> DataFrame:
    """Number suggestions 1..N per group by column then rule, and key them by table identity.

    ``table`` gives each group's table name where groups are separate runs.

    The numbering window holds one group's suggestions, at most six per
    column, so its single partition per group stays small.
    """
    g = list(group_cols)
    w = Window.partitionBy(*g).orderBy(F.col("column"), F.col("rule_order")) if g else \
        Window.orderBy(F.col("column"), F.col("rule_order"))
    numbered = with_constraint_text(suggestions).withColumn("n", F.row_number().over(w))
    return numbered.select(
        *g, "column", "constraint", "constraint_code",
        suggestion_key(table_id, F.col("column"), F.col("n"), table).alias("suggestion_hash_key"),
        F.lit("Y").alias("enable"),
        table_key(table_id, table).alias("table_hash_key"),
    )
