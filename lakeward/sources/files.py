"""Batch sources: CSV and line files, the raw zone, tables by path, result folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.runs import RUN_COLUMNS

RAW_SCHEMA = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# Folder names of the three result histories, by kind.
RESULT_FOLDERS = {
    "suggestion": "constraint-suggestion-results",
    "check": "constraints-verification-results",
    "metric": "constraints-analysis-results",
}


def read_csv(spark: SparkSession, path: str, empty_as_null: bool = True) -> DataFrame:
    """CSV files whose first line names the columns; every value is text.

    Without ``empty_as_null`` an empty or missing field is empty text.
    """
    rows = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    return rows if empty_as_null else rows.na.fill("")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line of the files is one payload, unchanged, in column ``data``."""
    return spark.read.text(path).withColumnRenamed("value", "data")


def read_file_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of the files at ``path``, a file, a folder or a list of them, as (file_key, line_no, line).

    ``file_key`` is the file's path and ``line_no`` counts from 1; only a
    newline ends a line.  Large files are read in blocks by many tasks: a
    line's number is its place within its block plus the lines of the blocks
    before it, so only one row per block is shuffled.
    """
    block = ["file_key", "__start"]
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_key"), F.col("_metadata.file_block_start").alias("__start"),
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("__id"))
    blocks = lines.groupBy(*block).agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("file_key").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    return lines.join(blocks, block).select(
        "file_key", (F.col("__id") - F.col("__first") + F.col("__before") + 1).alias("line_no"), "line")


def read_payloads(spark: SparkSession, path: str, format: str | None = None) -> DataFrame:
    """Payloads of a source file in column ``data``: CSV rows as JSON objects, other files line by line.

    The format is ``csv`` or ``text``; without it, a path ending in ``.csv``
    (any case) is read as CSV.  An empty file gives no rows.
    """
    fmt = format or ("csv" if path.lower().endswith(".csv") else "text")
    if fmt == "csv":
        rows = read_csv(spark, path)
        return rows.select(F.to_json(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in rows.columns]),
                                     {"ignoreNullFields": "false"}).alias("data"))
    return read_lines(spark, path)


def read_raw(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    """The raw zone under ``root``; with ``feed`` only that feed's partition is read.

    Reading the root (not a feed sub-folder) goes through the sink's commit
    log, and the filter on the partition column prunes the other feeds.
    """
    df = spark.read.schema(RAW_SCHEMA).json(root)
    return df.where(F.col("feed") == feed) if feed is not None else df


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """A table addressed by path, in any format Spark can read."""
    return spark.read.format(format).load(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_results(spark: SparkSession, root: str, kind: str, schema: T.StructType) -> DataFrame:
    """A result history folder; run columns come back as zero-padded text.

    ``schema`` holds the payload columns; the eight run columns are added as
    STRING so partition values keep their padding (``month=01`` stays ``01``).
    """
    fields = list(schema.fields) + [T.StructField(c, T.StringType()) for c in RUN_COLUMNS]
    return spark.read.schema(T.StructType(fields)).parquet(f"{root.rstrip('/')}/{RESULT_FOLDERS[kind]}")
