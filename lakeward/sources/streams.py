"""Streaming sources: record streams and the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeward.sources.files import RAW_SCHEMA

# Record envelope as a stream source delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("stream_name", T.StringType()),
    T.StructField("approximate_arrival_ts", T.TimestampType()),
])


def read_records(spark: SparkSession, path: str | None = None, format: str = "parquet",
                 schema: T.StructType | None = ENVELOPE_SCHEMA, **options) -> DataFrame:
    """Records of a stream, from the earliest one on the first run.

    File formats read every file present at the first run and then new files
    (their earliest-first behaviour); broker formats take their own start
    options through ``options``.
    """
    reader = spark.readStream.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def stream_raw(spark: SparkSession, root: str, schema: T.StructType = RAW_SCHEMA, **options) -> DataFrame:
    """New raw-zone JSON files under a fixed schema, through the zone's commit log."""
    return spark.readStream.schema(schema).options(**options).json(root)
