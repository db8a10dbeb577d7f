"""Column profiles: the statistics behind metrics, type detection and suggestions.

One grouped aggregate computes, for every column, the row count, non-null
count, an approximate distinct count, the value-class counts of text and the
summary of numeric readings.  Histograms are then built only for columns whose
estimated distinct count is at most ``HISTOGRAM_CANDIDATE_LIMIT``, with one
``groupBy(column, value)`` whose partial aggregation runs before the shuffle,
so hot values never reach one task whole.

The candidate limit is exact for the histogram decision: Spark's HyperLogLog++
at relative standard deviation 0.05 has 512 registers and, below its switch
point, returns the linear-counting estimate ``512 * ln(512 / empty)``.  A column
with at most 120 distinct values leaves at least 392 registers empty, so its
estimate is at most 137 and it is always a candidate.  Smaller deviations mean
more registers and smaller estimates, so :func:`profile` accepts any deviation
up to 0.05.  The limit of 120 is then applied to exact counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions import patterns as P
from lakeward.session import cut_lineage

HISTOGRAM_LIMIT = 120
HISTOGRAM_CANDIDATE_LIMIT = 240
DEFAULT_RSD = 0.05

PROFILE_FIELDS = [
    ("n", "bigint"), ("non_null", "bigint"), ("approx_distinct", "bigint"),
    ("n_integral", "bigint"), ("n_fractional", "bigint"), ("n_boolean", "bigint"), ("n_string", "bigint"),
    ("num_count", "bigint"), ("num_min", "double"), ("num_max", "double"), ("num_sum", "double"),
    ("num_sum_squares", "double"), ("num_mean", "double"), ("num_stddev", "double"),
    ("n_non_negative", "bigint"),
]


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column by exact name, whatever characters it holds."""
    return F.col(quote(name))


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "string"
    if P.is_numeric_type(dtype):
        return "numeric"
    if isinstance(dtype, P.NESTED_TYPES):
        return "nested"
    return "other"


# Statistic families: a job computes only the ones it reads; the others come back null.
ALL_FAMILIES = frozenset({"approx", "classes", "numeric", "summary"})
PROFILE_FAMILIES = frozenset({"approx", "classes", "numeric"})


def column_stats(df: DataFrame, group_cols: list[str] | tuple[str, ...] = (),
                 columns: list[str] | None = None, rsd: float = DEFAULT_RSD,
                 families: frozenset[str] = ALL_FAMILIES) -> DataFrame:
    """One row per (group, column) with the fields of ``PROFILE_FIELDS``, in one scan.

    Row and non-null counts are always computed; ``families`` adds the
    approximate distinct count (``approx``), text value classes (``classes``),
    numeric count, min, max and non-negative count (``numeric``) and numeric
    sum, sum of squares, mean and standard deviation (``summary``).
    """
    group_cols = list(group_cols)
    names = columns if columns is not None else df.columns
    kinds = {c: _kind(df.schema[c].dataType) for c in names}
    prep = [col(g).alias(f"__g{j}") for j, g in enumerate(group_cols)]
    for i, c in enumerate(names):
        v = col(c)
        prep.append(v.alias(f"__v{i}"))
        if kinds[c] == "string" and families & {"classes", "numeric", "summary"}:
            prep.append(P.value_class(v).alias(f"__k{i}"))
    staged = df.select(*prep)
    # Numeric readings are computed from the staged class so each regex runs once per value.
    readings = []
    for i, c in enumerate(names):
        if not families & {"numeric", "summary"}:
            break
        if kinds[c] == "string":
            k = F.col(f"__k{i}")
            readings.append(F.when(k.isin("integral", "fractional"), F.col(f"__v{i}").try_cast("double"))
                            .alias(f"__r{i}"))
        elif kinds[c] == "numeric":
            readings.append(F.col(f"__v{i}").cast("double").alias(f"__r{i}"))
    staged = staged.select("*", *readings)

    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(names):
        v, kind = F.col(f"__v{i}"), kinds[c]
        aggs.append(F.count(v).alias(f"__nn{i}"))
        if kind != "nested" and "approx" in families:
            aggs.append(F.approx_count_distinct(v, rsd).alias(f"__ad{i}"))
        if kind == "string" and "classes" in families:
            k = F.col(f"__k{i}")
            for cls in ("integral", "fractional", "boolean", "string"):
                aggs.append(F.count_if(k == cls).alias(f"__{cls}{i}"))
        if kind in ("string", "numeric"):
            r = F.col(f"__r{i}")
            if "numeric" in families:
                aggs += [F.count(r).alias(f"__rc{i}"), F.min(r).alias(f"__rmin{i}"),
                         F.max(r).alias(f"__rmax{i}"), F.count_if(r >= 0).alias(f"__rnn{i}")]
            if "summary" in families:
                aggs += [F.sum(r).alias(f"__rsum{i}"), F.sum(r * r).alias(f"__rsq{i}"),
                         F.avg(r).alias(f"__ravg{i}"), F.stddev_pop(r).alias(f"__rsd{i}")]
    gcols = [F.col(f"__g{j}") for j in range(len(group_cols))]
    wide = staged.groupBy(*gcols).agg(*aggs) if gcols else staged.agg(*aggs)

    def lit_null(t):
        return F.lit(None).cast(t)

    entries = []
    for i, c in enumerate(names):
        kind = kinds[c]
        has_num = kind in ("string", "numeric") and "numeric" in families
        has_sum = kind in ("string", "numeric") and "summary" in families
        has_cls = kind == "string" and "classes" in families
        has_ad = kind != "nested" and "approx" in families

        def get(a, t, ok):
            return F.col(a).cast(t) if ok else lit_null(t)
        entries.append(F.struct(
            F.lit(c).alias("column"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.lit(kind).alias("kind"),
            F.col("__n").alias("n"),
            F.col(f"__nn{i}").alias("non_null"),
            get(f"__ad{i}", "bigint", has_ad).alias("approx_distinct"),
            get(f"__integral{i}", "bigint", has_cls).alias("n_integral"),
            get(f"__fractional{i}", "bigint", has_cls).alias("n_fractional"),
            get(f"__boolean{i}", "bigint", has_cls).alias("n_boolean"),
            get(f"__string{i}", "bigint", has_cls).alias("n_string"),
            get(f"__rc{i}", "bigint", has_num).alias("num_count"),
            get(f"__rmin{i}", "double", has_num).alias("num_min"),
            get(f"__rmax{i}", "double", has_num).alias("num_max"),
            get(f"__rsum{i}", "double", has_sum).alias("num_sum"),
            get(f"__rsq{i}", "double", has_sum).alias("num_sum_squares"),
            get(f"__ravg{i}", "double", has_sum).alias("num_mean"),
            get(f"__rsd{i}", "double", has_sum).alias("num_stddev"),
            get(f"__rnn{i}", "bigint", has_num).alias("n_non_negative"),
        ))
    long = wide.select(*[F.col(f"__g{j}").alias(g) for j, g in enumerate(group_cols)],
                       F.inline(F.array(*entries)))
    detected = F.when((F.col("kind") == "string") & F.col("n_integral").isNotNull(), P.detected_type(
        F.col("n") - F.col("non_null"), F.col("n_integral"), F.col("n_fractional"),
        F.col("n_boolean"), F.col("n_string")))
    for c in names:
        name = P.declared_type_name(df.schema[c].dataType)
        if name:
            detected = detected.when(F.col("column") == c, F.lit(name))
    return long.withColumns({
        "completeness": F.try_divide(F.col("non_null"), F.col("n")),
        "detected_type": detected,
    })


def unpivot_values(df: DataFrame, columns: list[str], group_cols: list[str] = ()) -> DataFrame:
    """(group..., column, value) with every value as text, nulls kept."""
    entries = [F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("value")) for c in columns]
    return df.select(*[col(g).alias(g) for g in group_cols], F.inline(F.array(*entries)))


def histograms(df: DataFrame, stats: DataFrame, group_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Exact (group..., column, value, count) for every histogram candidate column.

    ``stats`` is the output of :func:`column_stats` on the same data.
    """
    group_cols = list(group_cols)
    candidates = stats.where((F.col("kind") != "nested")
                             & (F.col("approx_distinct") <= HISTOGRAM_CANDIDATE_LIMIT))
    names = [r.column for r in candidates.select("column").distinct().collect()]
    if not names:
        schema = ", ".join([f"{quote(g)} {df.schema[g].dataType.simpleString()}" for g in group_cols]
                           + ["column string", "value string", "count bigint"])
        return df.sparkSession.createDataFrame([], schema)
    values = unpivot_values(df, names, group_cols)
    if group_cols:
        values = values.join(candidates.select(*group_cols, "column"), group_cols + ["column"], "left_semi")
    return values.groupBy(*group_cols, "column", "value").agg(F.count(F.lit(1)).alias("count"))


def histogram_summary(hist: DataFrame, group_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per (group, column): exact distinct non-null values, singletons and null rows."""
    nonnull = F.col("value").isNotNull()
    return hist.groupBy(*group_cols, "column").agg(
        F.count_if(nonnull).alias("distinct_values"),
        F.count_if(nonnull & (F.col("count") == 1)).alias("singletons"),
        F.coalesce(F.sum(F.when(~nonnull, F.col("count"))), F.lit(0)).alias("null_rows"),
    )


def profile(df: DataFrame, group_cols: list[str] | tuple[str, ...] = (), columns: list[str] | None = None,
            rsd: float = DEFAULT_RSD) -> tuple[DataFrame, DataFrame]:
    """Profile every column: (profile rows, exact histograms of histogram columns).

    Two scans of ``df`` whatever the number of columns.  The statistics and
    histograms are small and read several times by rules, checks and reports,
    so each is written once to the shared folder; the profile is their join.
    """
    if rsd > DEFAULT_RSD:
        raise ValueError(f"profile needs rsd <= {DEFAULT_RSD}: coarser sketches could hide histogram columns")
    group_cols = list(group_cols)
    stats = cut_lineage(column_stats(df, group_cols, columns, rsd, PROFILE_FAMILIES))
    hist_all = cut_lineage(histograms(df, stats, group_cols))
    summary = histogram_summary(hist_all, group_cols)
    prof = stats.join(summary, group_cols + ["column"], "left").withColumn(
        "has_histogram",
        F.coalesce(F.col("distinct_values") <= HISTOGRAM_LIMIT, F.lit(False))
        & (F.col("approx_distinct") <= HISTOGRAM_CANDIDATE_LIMIT))
    keep = prof.where("has_histogram").select(*group_cols, "column")
    hist = hist_all.join(keep, group_cols + ["column"], "left_semi")
    return prof, hist
