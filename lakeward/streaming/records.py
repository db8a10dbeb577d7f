"""Streams over the record envelope: direct parsing and running per-stream counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.json import is_json_object
from lakeward.functions.text import decode_utf8, is_valid_utf8
from lakeward.streaming.bronze import parse_payload


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def payload_kind_counts(records: DataFrame) -> DataFrame:
    """Per (stream_name, arrival_date): records, JSON objects, invalid UTF-8 and other payloads."""
    valid = is_valid_utf8(F.col("data"))
    obj = valid & is_json_object(F.col("data").cast("string"))
    return records.groupBy("stream_name", utc_date(F.col("approximate_arrival_ts")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(obj).alias("json_objects"),
        F.count_if(~valid).alias("invalid_utf8"),
        F.count_if(valid & ~obj).alias("other"),
    )


def count_payload_kinds(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-stream, per-arrival-date counts as streaming state.

    Each micro-batch writes the complete current counts to ``out/batch_id=<id>``,
    replacing that folder if the batch is replayed after a failure, so the
    newest folder always holds the whole result once.  No watermark is set:
    late records still count under their own arrival date, and the state holds
    one row per (stream, date).
    """
    def snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (payload_kind_counts(records).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(snapshot))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_snapshot(spark, out: str) -> DataFrame:
    """The newest complete snapshot written by :func:`count_payload_kinds`."""
    snapshots = spark.read.parquet(out)
    newest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(newest, "batch_id", "left_semi").drop("batch_id")


def parsed_records(records: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Decode and parse record payloads into the columns of ``schema``, keeping envelope columns ``keep``."""
    decoded = records.select(*keep, decode_utf8(F.col("data")).alias("text"))
    parsed = decoded.select(*keep, parse_payload(decoded, schema, col="text").alias("p"))
    return parsed.select(*keep, *[F.col("p")[f.name].alias(f.name) for f in schema.fields])
