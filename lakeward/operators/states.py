"""Mergeable metric states: metrics of a growing table without rescanning it.

States are kept per ingest-date partition.  Counts and sums merge by
addition, minimum and maximum by min and max, the standard deviation from
count, sum and sum of squares, distinct counts by a union of HyperLogLog
sketches, quartiles by merged KLL sketches, frequent values by merged
frequent-item summaries and returning keys by theta sketches.  Running totals
are stored per date and continued from the newest one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions import patterns as P
from lakeward.operators.profile import col, column_stats, quote
from lakeward.sources.files import read_if_present
from lakeward.sources.sinks import append_partitioned

# log2 of the sketch's register count: relative standard error 1.04 / sqrt(2^12), about 1.6%.
SKETCH_LG_K = 12
# Size of a KLL sketch: ranks are off by at most 0.2% of the values.
QUANTILE_K = 2000
# Values a frequent-item summary follows: counts are off by at most 0.1% of the rows.
FREQUENT_ITEMS = 4096
# log2 of the keys a theta sketch holds: up to so many its counts are exact, beyond within about 1%.
KEY_LG_K = 16


def metric_states(df: DataFrame, by: list[str]) -> DataFrame:
    """One state row per (partition, column): rows, non_null and numeric count, sum, min, max, sum of squares."""
    stats = column_stats(df, by, families=frozenset({"numeric", "summary"}))
    return stats.select(
        *by, "column", F.col("n").alias("rows"), "non_null",
        F.coalesce(F.col("num_count"), F.lit(0)).alias("numeric_count"),
        F.coalesce(F.col("num_sum"), F.lit(0.0)).alias("numeric_sum"),
        F.col("num_min").alias("numeric_min"), F.col("num_max").alias("numeric_max"),
        F.coalesce(F.col("num_sum_squares"), F.lit(0.0)).alias("sum_squares"),
    )


def merge_states(states: DataFrame, by: list[str] = ()) -> DataFrame:
    """Whole-scope metrics from stored states: size, completeness, mean, min, max, population stddev."""
    merged = states.groupBy(*by, "column").agg(
        F.sum("rows").alias("size"), F.sum("non_null").alias("non_null"),
        F.sum("numeric_count").alias("numeric_count"), F.sum("numeric_sum").alias("s"),
        F.min("numeric_min").alias("min"), F.max("numeric_max").alias("max"),
        F.sum("sum_squares").alias("ss"))
    n = F.col("numeric_count")
    mean = F.try_divide(F.col("s"), n)
    variance = F.greatest(F.lit(0.0), F.try_divide(F.col("ss"), n) - mean * mean)
    return merged.select(
        *by, "column", F.col("size").cast("bigint").alias("size"),
        F.try_divide(F.col("non_null"), F.col("size")).alias("completeness"),
        n.cast("bigint").alias("numeric_count"), mean.alias("mean"), "min", "max",
        F.when(n > 0, F.sqrt(variance)).alias("stddev"))


def distinct_sketches(df: DataFrame, by: list[str], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HyperLogLog sketch of non-null values per (partition, column), the ``by`` columns included.

    Integers are sketched as integers, everything else as text.
    """
    def value(name: str) -> Column:
        integral = isinstance(df.schema[name].dataType, T.IntegralType)
        return col(name).cast("bigint" if integral else "string")

    sketches = [F.hll_sketch_agg(value(c), lg_k).alias(f"__s{i}") for i, c in enumerate(df.columns)]
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"__s{i}").alias("sketch")) for i, c in enumerate(df.columns)]
    return df.groupBy(*[col(b) for b in by]).agg(*sketches).select(*[col(b) for b in by], F.inline(F.array(*entries)))


def merge_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Distinct estimates per (scope, column) from the union of stored sketches."""
    return sketches.groupBy(*by, "column").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("approx_distinct"))


def _after(order: list[str], newest: Row) -> Column:
    """Rows that come after ``newest`` in ``order``, as plain comparisons that prune partitions."""
    later = F.lit(False)
    for name in reversed(order):
        later = (col(name) > newest[name]) | ((col(name) == newest[name]) & later)
    return later


def carry_totals(df: DataFrame, root: str, order: list[str], key: str, daily: Callable[[DataFrame], DataFrame],
                 merge: dict[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """Carry totals forward over the dates of ``df`` in the table at ``root``; return that table.

    ``daily`` turns rows into one row of counts per date (``order``) and
    ``key``.  The table holds, per date and key, the totals up to that date:
    sums, or what the aggregate in ``merge`` for that column gives.  Only
    dates after the newest stored one are read from ``df`` and added to its
    totals, so dates must arrive in order and complete.
    """
    stored = read_if_present(df.sparkSession, root)
    newest = stored and stored.select(F.max(F.struct(*order)).alias("newest")).first()["newest"]
    days = daily(df.where(_after(order, newest)) if newest else df)
    counts = [c for c in days.columns if c not in [*order, key]]
    schema = days.schema
    if newest:
        days = days.unionByName(stored.where(F.struct(*order) == F.struct(*[F.lit(v) for v in newest])))
    # One row per date and key: a state table whose size does not depend on the number of rows.
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.select(*order, key, *[(merge or {}).get(c, F.sum)(c).over(w).alias(c) for c in counts])
    append_partitioned(totals.where(_after(order, newest)) if newest else totals, root, [])
    return df.sparkSession.read.schema(schema).parquet(root)


def growing_quartiles(df: DataFrame, root: str, order: list[str], columns: list[str]) -> DataFrame:
    """Quartiles of each column's numeric readings on all dates up to each date: date, column, readings, q1, median, q3.

    A KLL sketch per column is carried in the table at ``root``, so a later call
    reads only the dates that came since.  A quartile is one of the values, its
    rank off by at most 0.2% of them; without readings it is null.
    """
    def daily(rows: DataFrame) -> DataFrame:
        readings = [P.numeric_reading(col(c), rows.schema[c].dataType) for c in columns]
        sketches = [F.kll_sketch_agg_double(r, QUANTILE_K).alias(f"__s{i}") for i, r in enumerate(readings)]
        entries = [F.struct(F.lit(c).alias("column"), F.col(f"__s{i}").alias("sketch")) for i, c in enumerate(columns)]
        return rows.groupBy(*order).agg(*sketches).select(*order, F.inline(F.array(*entries)))

    totals = carry_totals(df, root, order, "column", daily, {"sketch": lambda c: F.kll_merge_agg_double(c, QUANTILE_K)})
    readings = F.kll_sketch_get_n_double("sketch")
    quartile = [F.when(readings > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name)
                for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return totals.select(*order, "column", readings.alias("readings"), *quartile)


def frequent_states(df: DataFrame, by: list[str]) -> DataFrame:
    """Frequent-item summaries of every column's values as text: one row per (partition, column) with its ``rows``."""
    summaries = [F.expr(f"approx_top_k_accumulate(cast({quote(c)} as string), {FREQUENT_ITEMS})").alias(f"__s{i}")
                 for i, c in enumerate(df.columns)]
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"__s{i}").alias("summary")) for i, c in enumerate(df.columns)]
    counted = df.groupBy(*[col(b) for b in by]).agg(F.count(F.lit(1)).alias("rows"), *summaries)
    return counted.select(*[col(b) for b in by], "rows", F.inline(F.array(*entries)))


def merge_frequent(states: DataFrame, share: float) -> DataFrame:
    """Values that fill more than ``share`` of a column, from stored summaries: column, value, approx_count.

    None above the share is missed and none below half of it listed, as long
    as ``share`` is at least 0.5%; counts are off by at most 0.1% of the rows.
    """
    merged = states.groupBy("column").agg(F.sum("rows").alias("rows"), F.expr(f"approx_top_k_combine(summary, {FREQUENT_ITEMS})").alias("summary"))
    most = min(FREQUENT_ITEMS, int(2 / share) + 1)
    found = merged.select("column", "rows", F.expr(f"inline(approx_top_k_estimate(summary, {most}))").alias("value", "approx_count"))
    return found.where(F.col("value").isNotNull() & (F.col("approx_count") > 0.75 * share * F.col("rows"))).select("column", "value", "approx_count")


def returning_keys(df: DataFrame, root: str, order: list[str], key: Column) -> DataFrame:
    """Distinct keys of each date, split into new ones and those an earlier date had: date, keys, new_keys, returning_keys.

    A theta sketch of all keys so far is carried in the table at ``root``, so a
    later call reads only the dates that came since.  Null keys don't count.
    """
    def daily(rows: DataFrame) -> DataFrame:
        today = rows.groupBy(*order).agg(F.theta_sketch_agg(key, KEY_LG_K).alias("today"))
        return today.select(*order, F.lit("keys").alias("of"), "today", F.col("today").alias("seen"))

    totals = carry_totals(df, root, order, "of", daily, {"today": F.last, "seen": lambda c: F.theta_union_agg(c, KEY_LG_K)})
    # One row per date.
    before = F.lag("seen").over(Window.partitionBy("of").orderBy(*order))
    keys = F.theta_sketch_estimate("today")
    new = F.when(before.isNull(), keys).otherwise(F.theta_sketch_estimate(F.theta_difference("today", before)))
    return totals.select(*order, keys.alias("keys"), new.alias("new_keys")).withColumn("returning_keys", F.col("keys") - F.col("new_keys"))
