"""Bronze building: parse one feed's raw payloads under a schema fixed before the stream starts."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.json import is_json_object, object_entries, variant_type
from lakeward.operators.profile import col
from lakeward.sources.files import read_raw
from lakeward.sources.sinks import write_bronze
from lakeward.sources.streams import stream_raw
from lakeward.streaming.landing import stamp_ingest_date
from lakeward.streaming.runner import run_to_end

DATE_PARTS = ("year", "month", "day")
# Name of the counts taken while bronze rows are written; no payload field starts with a line break.
LOAD = "\nload"


def sorted_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(sorted(schema.fields, key=lambda f: f.name))


def check_field_names(schema: T.StructType) -> None:
    """Raise when a field cannot be a column of its own beside the ingest date, case ignored."""
    clash = [f.name for f in schema.fields if f.name.lower() in DATE_PARTS]
    if clash:
        raise ValueError(f"payload fields {clash} collide with the ingest-date columns year, month, day")
    lower = [f.name.lower() for f in schema.fields]
    alike = [f.name for f in schema.fields if lower.count(f.name.lower()) > 1]
    if alike:
        raise ValueError(f"payload fields {alike} differ only in case; give a schema that names one of them")


def ddl_to_schema(spark: SparkSession, ddl: str) -> T.StructType:
    """A struct type from DDL text such as ``STRUCT<a: BIGINT>`` or ``a BIGINT, b STRING``."""
    return spark.range(0).select(F.from_json(F.lit("{}"), ddl).alias("x")).schema["x"].dataType


def merged_payload_schema(df: DataFrame, col: str = "data") -> T.StructType:
    """Schema of every key that any JSON-object payload holds, types merged over all records.

    Types merge in a partial aggregate per key, so only one row per key reaches
    the driver.  Without any JSON object the schema has no fields.
    """
    return feed_schemas(df.select(F.lit("").alias("feed"), F.col(col).alias("data"))).get("", T.StructType([]))


def feed_schemas(raw: DataFrame) -> dict[str, T.StructType]:
    """:func:`merged_payload_schema` of every feed of ``raw`` (feed, data), in one scan; feeds without any key are left out."""
    entries = raw.select("feed", F.explode(object_entries(F.col("data"))).alias("field", "value"))
    fields: dict[str, list[T.StructField]] = {}
    for r in entries.groupBy("feed", "field").agg(F.schema_of_variant_agg("value").alias("type")).collect():
        fields.setdefault(r["feed"], []).append(T.StructField(r["field"], variant_type(r["type"])))
    return {feed: sorted_schema(T.StructType(found)) for feed, found in fields.items()}


def infer_payload_schema(df: DataFrame, col: str = "data", order_by: list[str] | None = None) -> T.StructType:
    """Schema of one payload: the first JSON-object record in ``order_by`` order.

    Fields are sorted by name and a JSON null is typed STRING, as Spark's JSON
    inference does.  Raises when no record is a JSON object.
    """
    objects = df.where(is_json_object(F.col(col)))
    if order_by:
        objects = objects.orderBy(*order_by)
    first = objects.select(col).limit(1).collect()
    if not first:
        raise ValueError("no payload is a JSON object, so no schema can be inferred")
    ddl = df.sparkSession.range(1).select(F.schema_of_json(F.lit(first[0][0]))).collect()[0][0]
    return sorted_schema(ddl_to_schema(df.sparkSession, ddl))


def parse_payload(df: DataFrame, schema: T.StructType, col: str = "data", corrupt_col: str | None = None) -> Column:
    """The payload parsed under ``schema``; null fields unless the text is exactly one JSON object.

    With ``corrupt_col`` the struct gains that field, holding the whole text
    when the payload is not one object or any value did not fit its type.
    """
    text = F.col(col)
    if corrupt_col is None:
        return F.when(is_json_object(text), F.from_json(text, schema))
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(corrupt_col, T.StringType())])
    parsed = F.from_json(text, with_corrupt, {"columnNameOfCorruptRecord": corrupt_col, "mode": "PERMISSIVE"})
    obj = is_json_object(text)
    fields = [F.when(obj, parsed[f.name]).alias(f.name) for f in schema.fields]
    corrupt = F.when(text.isNull(), F.lit(None)).when(~obj, text).otherwise(parsed[corrupt_col])
    return F.struct(*fields, corrupt.alias(corrupt_col))


def bronze_rows(raw: DataFrame, schema: T.StructType, as_of=None, later_fields: str | None = None) -> DataFrame:
    """Raw rows to bronze rows: payload fields sorted by name, then the ingest date parts.

    ``later_fields`` names one more column, before the date, for what the schema has no place
    for: a JSON object of every key with a value that is not in the schema or doesn't fit its
    type there, null if there is none.  Of a repeated key the last value that fits counts.
    """
    schema = sorted_schema(schema)
    check_field_names(schema)
    parsed = stamp_ingest_date(raw, as_of).select(parse_payload(raw, schema).alias("payload"), "data", *DATE_PARTS)
    columns = [F.col("payload")[f.name].alias(f.name) for f in schema.fields]
    if later_fields:
        if later_fields in schema.names:
            raise ValueError(f"the payload has a field named {later_fields}")
        # Keys the schema has a value for.
        filled = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(F.col("payload")[f.name].isNotNull(), F.lit(f.name)) for f in schema.fields]))
        others = F.map_filter(object_entries(F.col("data")), lambda k, v: ~F.is_variant_null(v) & ~F.array_contains(filled, k))
        columns.append(F.when(F.size(others) > 0, F.to_json(others)).alias(later_fields))
    return parsed.select(*columns, *DATE_PARTS)


def _stored_schema(spark: SparkSession, checkpoint: str) -> T.StructType | None:
    try:
        rows = spark.read.text(f"{checkpoint}/payload_schema").collect()
    except AnalysisException:
        return None
    return T.StructType.fromJson(json.loads(rows[0][0])) if rows else None


def fixed_schema(spark: SparkSession, raw_root: str, feed: str, checkpoint: str,
                 schema: T.StructType | None = None) -> T.StructType:
    """The payload schema of a bronze stream: stored with its checkpoint on the first run.

    A restart reads the stored schema and never infers again.  Without an
    explicit ``schema`` the first run infers it from all raw records of the feed,
    so that no field is lost.
    """
    stored = _stored_schema(spark, checkpoint)
    if stored is not None:
        return stored
    if schema is None:
        schema = merged_payload_schema(read_raw(spark, raw_root, feed))
        if not schema.fields:
            raise ValueError(f"no payload of feed {feed} is a JSON object, so no schema can be inferred")
    schema = sorted_schema(schema)
    check_field_names(schema)
    spark.createDataFrame([(json.dumps(schema.jsonValue()),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(f"{checkpoint}/payload_schema")
    return schema


def build_bronze(spark: SparkSession, raw_root: str, feed: str, root: str, checkpoint: str,
                 schema: T.StructType | None = None, as_of=None, trigger: dict | None = None,
                 format: str = "parquet", later_fields: str | None = None, **source_options) -> StreamingQuery:
    """Start the bronze stream for ``feed``: parse, flatten, stamp, append partitioned by ingest date.

    Rows and non-null values are counted while they are written, see :func:`load_metrics`.
    ``later_fields`` is as in :func:`bronze_rows`; ``source_options`` go to the raw-zone file source, e.g. ``maxFilesPerTrigger`` to bound micro-batches.
    """
    payload_schema = fixed_schema(spark, raw_root, feed, checkpoint, schema)
    raw = stream_raw(spark, raw_root, **source_options).where(F.col("feed") == feed)
    rows = bronze_rows(raw, payload_schema, as_of, later_fields)
    counts = [F.count(col(c)).alias(c) for c in rows.columns if c not in DATE_PARTS]
    return write_bronze(rows.observe(LOAD, F.count(F.lit(1)).alias(LOAD), *counts), root, f"{checkpoint}/query", trigger, format)


def load_metrics(query: StreamingQuery) -> list[tuple[str, str, str, float]]:
    """Size and completeness of the rows that a finished bronze query added: (entity, instance, name, value).

    They were counted during the write, so the rows aren't read again.  A query that added no
    rows has no metrics.
    """
    progress = query.recentProgress
    if progress and progress[0].batchId > 0 and len(progress) >= int(SparkSession.active().conf.get("spark.sql.streaming.numRecentProgressUpdates")):
        raise ValueError("the load had more batches than the session remembers; raise spark.sql.streaming.numRecentProgressUpdates")
    counts: dict[str, int] = {}
    for batch in progress:
        for name, n in (batch.observedMetrics[LOAD].asDict() if LOAD in batch.observedMetrics else {}).items():
            counts[name] = counts.get(name, 0) + n
    size = counts.pop(LOAD, 0)
    if not size:
        return []
    return [("Dataset", "*", "Size", float(size)), *(("Column", c, "Completeness", n / size) for c, n in counts.items())]


def build_all_feeds(spark: SparkSession, raw_root: str, root: str, checkpoint: str, as_of=None,
                    trigger: dict | None = None, format: str = "parquet") -> dict[str, T.StructType]:
    """Bring one bronze table per feed, ``root/<feed>``, up to date with the raw zone; return the feeds' schemas.

    Each feed has a stream of its own with a checkpoint below ``checkpoint``, where its schema is
    stored on its first run; all new feeds' schemas are inferred from all their records in one
    scan.  The streams run side by side.  A feed without any parseable payload gets no table until
    one arrives.  A feed that fails doesn't stop the others; once these are done, the job fails
    and names it.
    """
    raw = read_raw(spark, raw_root)
    feeds = [r["feed"] for r in raw.select("feed").distinct().collect()]
    schemas = {feed: _stored_schema(spark, f"{checkpoint}/{feed}") for feed in feeds}
    new = [feed for feed, schema in schemas.items() if schema is None]
    schemas |= dict.fromkeys(new) | feed_schemas(raw.where(F.col("feed").isin(new)))
    schemas = {feed: schema for feed, schema in schemas.items() if schema is not None}
    running, failed = {}, {}
    for feed, schema in schemas.items():
        try:
            running[feed] = build_bronze(spark, raw_root, feed, f"{root}/{feed}", f"{checkpoint}/{feed}", schema, as_of, trigger, format)
        except ValueError as error:
            failed[feed] = error
    for feed, query in running.items():
        try:
            run_to_end(query)
        except (RuntimeError, StreamingQueryException) as error:
            failed[feed] = error
    if failed:
        raise ExceptionGroup(f"no complete bronze table for {', '.join(sorted(failed))}", list(failed.values()))
    return schemas
