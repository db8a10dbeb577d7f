"""Ingestion jobs: source files, publishing, the raw zone and the record stream."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.json import is_json_object, object_entries
from lakeward.operators import lines as L
from lakeward.operators.profile import col
from lakeward.session import lake_table, work_dir
from lakeward.sources.files import read_file_lines, read_if_present, read_raw
from lakeward.sources.sinks import append_partitioned, write_once
from lakeward.sources.streams import read_records
from lakeward.streaming import bronze as B
from lakeward.streaming import records as R
from lakeward.streaming.landing import land_raw
from lakeward.streaming.runner import run_to_end

DAILYCASES_STREAM = "dailycases-stream"
DAILYCASES_FEED = "dailycases"
TESTING_FEED = "testing"
# Payload schema of the testing feed, fixed ahead of streaming.
TESTING_SCHEMA = ("area_code STRING, lab_id STRING, meta STRUCT<batch: BIGINT, device: STRING>, "
                  "pending BIGINT, positive BIGINT, rate DOUBLE, retest BOOLEAN, sample_date STRING, tests BIGINT")
TESTING_BRONZE_SCHEMA = TESTING_SCHEMA.replace("tests BIGINT", "tests STRING")
SHARDS = 8
SEQUENCE_DIGITS = 56
# Sequence numbers of arriving files: the batch of files in the upper bits, the record in the lower.
BATCH_NUMBER_BITS = 40
# Columns of a file listing; contents are never asked for.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
GLOB = re.compile(r"[\[\]{}*?\\]")


def dailycases_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in L.DAILYCASES_HEADER])


def _lines(spark, root):
    return lake_table(spark, root, "landing_files")


def _raw(spark, root):
    return lake_table(spark, root, "raw_zone")


def record_stream(spark: SparkSession, root: str) -> DataFrame:
    """The lake's stream_records table, one file or a folder of files, read as a record stream with the envelope schema."""
    # Spark streams a single file only when it is named by a pattern; this one fits no other name.
    return read_records(spark, f"{root.rstrip('/')}/{{stream_records.parquet}}", "parquet")


# ---------------------------------------------------------------- source files

def csv_lines_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """CSV source lines as rows with one text column per header field."""
    return L.csv_rows(_lines(spark, root), L.DAILYCASES_HEADER)


def text_lines_to_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Lines of non-CSV source files as unchanged payloads."""
    return L.text_payloads(_lines(spark, root))


TEXT_LINES_TO_PAYLOADS_SQL = """
SELECT file_key, line_no, regexp_replace(line, '\r$', '') AS data FROM landing_files
WHERE NOT lower(file_key) LIKE '%.csv' AND regexp_replace(line, '\r$', '') <> ''"""


def record_batches(spark: SparkSession, root: str) -> DataFrame:
    """All source lines numbered in one global order and cut into chunks and publish batches."""
    out = L.assign_batches(_lines(spark, root).select("file_key", "line_no"), ["file_key", "line_no"])
    return out.select("file_key", "line_no", "ordinal", "chunk_id", "batch_id")


RECORD_BATCHES_SQL = """
SELECT file_key, line_no, o AS ordinal, (o - 1) // 50000 AS chunk_id, (o - 1) // 500 AS batch_id
FROM (SELECT file_key, line_no, row_number() OVER (ORDER BY file_key COLLATE "binary", line_no) AS o
      FROM landing_files)"""


def source_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: format and counts of blank, header, short and long lines and of records."""
    return L.source_inventory(_lines(spark, root), L.DAILYCASES_HEADER)


def stream_records(lines: DataFrame, after: int, stream_name: str = DAILYCASES_STREAM,
                   batch_size: int = L.BATCH_SIZE, shards: int = SHARDS) -> DataFrame:
    """Source lines as stream records with sequence numbers from ``after`` + 1 on, in file order.

    CSV rows become JSON objects, other lines pass through; each record gets
    a random UUID partition key, a shard derived from it and ``batch_id``, its
    file's publish batch of at most ``batch_size`` records.
    """
    records = L.to_envelopes(L.payload_records(lines))
    numbered = L.number_rows(records, ["file_key", "line_no"])
    firsts = numbered.groupBy("file_key").agg(F.min("ordinal").alias("__first"))
    # One small row per file: adaptive execution broadcasts it, or splits the partition of a hot file.
    per_file = numbered.join(firsts, "file_key").withColumn("__in_file", F.col("ordinal") - F.col("__first"))
    number = (F.col("ordinal") + F.lit(after)).cast("string")
    return per_file.select(
        F.lpad(number, SEQUENCE_DIGITS, "0").alias("sequence_number"),
        F.concat(F.lit("shardId-"), F.lpad(F.pmod(F.xxhash64("partition_key"), F.lit(shards)).cast("string"),
                                           12, "0")).alias("shard_id"),
        "partition_key", "data", F.lit(stream_name).alias("stream_name"),
        F.current_timestamp().alias("approximate_arrival_ts"),
        "file_key", "line_no", F.floor(F.col("__in_file") / batch_size).cast("bigint").alias("batch_id"),
    )


def _last_sequence_number(spark: SparkSession, target: str) -> int:
    """The greatest sequence number published into ``target``; 0 when it holds no records yet.

    Each call's folder is named after the number it continues from, so only the newest is read.
    """
    published = read_if_present(spark, target)
    newest = published and published.select(F.max("after")).first()[0]
    if newest is None:
        return 0
    return int(published.where(F.col("after") == newest).agg(F.max("sequence_number")).first()[0])


def publish_lines(lines: DataFrame, target: str, stream_name: str = DAILYCASES_STREAM,
                  batch_size: int = L.BATCH_SIZE, shards: int = SHARDS) -> DataFrame:
    """Publish source lines as :func:`stream_records` into ``target``, where the landing job reads them.

    Sequence numbers continue after those already in ``target``; one job at a
    time may publish into it.  An empty input writes no records.  Returns the
    records of this call.
    """
    spark = lines.sparkSession
    last = _last_sequence_number(spark, target)
    records = stream_records(lines, last, stream_name, batch_size, shards)
    # An empty call leaves its number free for the next one, so it appends.
    append_partitioned(records, f"{target}/after={last}", [])
    return spark.read.schema(records.schema).parquet(f"{target}/after={last}")


def publish_file(spark: SparkSession, path: str, target: str, stream_name: str = DAILYCASES_STREAM) -> DataFrame:
    """Entry point: publish the CSV or text file at ``path``, or every file below that folder, into ``target``."""
    return publish_lines(read_file_lines(spark, path), target, stream_name)


def publish_arriving_files(spark: SparkSession, folder: str, target: str, checkpoint: str,
                           stream_name: str = DAILYCASES_STREAM, files_per_batch: int = 1000) -> DataFrame:
    """Entry point: publish every file below ``folder`` that no earlier call with this ``checkpoint`` published.

    A file stream keeps the list of published files in the checkpoint; only the
    paths of at most ``files_per_batch`` new files reach the Spark driver at a time.
    Each batch of files becomes one folder of records in ``target``, complete or
    absent, so a stopped call can be repeated.  A file counts once, by its
    path: it must be complete when it appears, and later changes are not seen.
    Sequence numbers grow from batch to batch; ``file_key`` is the path below
    ``folder``.  Returns the records of this call.
    """
    written: list[str] = []
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    base = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri().getPath().rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        paths = [GLOB.sub(r"\\\g<0>", r.path) for r in batch.collect()]
        lines = read_file_lines(batch.sparkSession, paths)
        key = F.expr("url_decode(replace(file_key, '+', '%2B'))")
        lines = lines.withColumn("file_key", F.substring_index(key, f"{base}/", -1))
        written.append(f"{target}/after={batch_id << BATCH_NUMBER_BITS}")
        write_once(stream_records(lines, batch_id << BATCH_NUMBER_BITS, stream_name), written[-1])

    # Files may arrive with any date, so none is too old.
    found = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", True)
             .option("maxFileAge", "36500d").option("maxFilesPerTrigger", files_per_batch).load(folder))
    run_to_end(found.select("path").writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    schema = stream_records(spark.createDataFrame([], "file_key string, line_no long, line string"), 0).schema
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)


def publish_file_records(spark: SparkSession, root: str) -> DataFrame:
    """Every source file's lines published as records in batches of at most 500."""
    target = work_dir(spark, "published-records")
    records = publish_lines(_lines(spark, root), target)
    return records.select("file_key", "line_no", "partition_key", "data", "batch_id")


# ---------------------------------------------------------------- raw zone

def raw_feed_scan(spark: SparkSession, root: str, feed: str = DAILYCASES_FEED) -> DataFrame:
    """One feed's raw rows; the feed filter is pushed to the scan."""
    return _raw(spark, root).where(F.col("feed") == feed).select("data", "year", "month", "day")


RAW_FEED_SCAN_SQL = "SELECT data, year, month, day FROM raw_zone WHERE feed = 'dailycases'"

# DuckDB test of "exactly one JSON object" used by the reference SQL below.
_IS_OBJECT_SQL = "CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END"


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows (field, data_type), types written as in a table definition."""
    return spark.createDataFrame([(f.name, _type_text(f.dataType)) for f in schema.fields],
                                 "field string, data_type string")


def _type_text(t: T.DataType) -> str:
    if isinstance(t, T.StructType):
        return "STRUCT<" + ", ".join(f"{f.name}: {_type_text(f.dataType)}" for f in t) + ">"
    if isinstance(t, T.ArrayType):
        return f"ARRAY<{_type_text(t.elementType)}>"
    return t.simpleString().upper()


def feed_columns(spark: SparkSession, raw_root: str, root: str, checkpoint: str, as_of: date | None = None) -> DataFrame:
    """Build every feed's bronze table and count the values kept: feed, column, data_type, rows, non_null."""
    found = None
    for feed, schema in B.build_all_feeds(spark, raw_root, root, checkpoint, as_of).items():
        names = [col(f.name) for f in schema]
        table = spark.read.parquet(f"{root}/{feed}").agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"__{i}") for i, c in enumerate(names)])
        entries = [F.struct(F.lit(feed).alias("feed"), F.lit(f.name).alias("column"), F.lit(_type_text(f.dataType)).alias("data_type"), "rows",
                            F.col(f"__{i}").alias("non_null")) for i, f in enumerate(schema)]
        counts = table.select(F.inline(F.array(*entries)))
        found = found.union(counts) if found else counts
    return found if found else spark.createDataFrame([], "feed string, column string, data_type string, rows long, non_null long")


def payload_schema_all(spark: SparkSession, root: str, feed: str = TESTING_FEED) -> DataFrame:
    """A feed's payload schema inferred from all its records."""
    return schema_rows(spark, B.merged_payload_schema(_raw(spark, root).where(F.col("feed") == feed)))


def payload_schema_one_record(spark: SparkSession, root: str, feed: str = DAILYCASES_FEED) -> DataFrame:
    """A feed's payload schema inferred from its first JSON-object record only."""
    raw = _raw(spark, root).where(F.col("feed") == feed)
    schema = B.infer_payload_schema(raw, order_by=["year", "month", "day", "data"])
    return schema_rows(spark, schema)


def parse_payloads_keep_corrupt(spark: SparkSession, root: str) -> DataFrame:
    """Testing-feed payloads parsed under the feed schema, keeping the text of any that do not fit."""
    raw = _raw(spark, root).where(F.col("feed") == TESTING_FEED)
    schema = B.ddl_to_schema(spark, TESTING_SCHEMA)
    parsed = raw.select(B.parse_payload(raw, schema, corrupt_col="corrupt_record").alias("p"),
                        "year", "month", "day")
    return parsed.select("p.*", "year", "month", "day")


def header_payload(text, names: list[str]):
    """True when the payload's keys include every header name, each holding its own name."""
    entries = object_entries(text)
    cond = F.lit(True)
    for n in names:
        cond = cond & (F.try_variant_get(entries[n], "$", "string") == n)
    return F.coalesce(cond, F.lit(False))


def split_quarantine(raw: DataFrame, header: list[str]) -> DataFrame:
    """Raw rows with ``reason``: not_object, header, or null for payloads fit for bronze."""
    data = F.col("data")
    reason = (F.when(~is_json_object(data), F.lit("not_object"))
              .when(header_payload(data, header), F.lit("header")))
    return raw.withColumn("reason", reason)


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Daily-cases raw rows split into bronze and a quarantine table; returns the quarantine."""
    out = work_dir(spark, "quarantine")
    raw = _raw(spark, root).where(F.col("feed") == DAILYCASES_FEED)
    # The reason is deterministic, so each output reads the feed itself rather than a full intermediate copy.
    split = split_quarantine(raw, L.DAILYCASES_HEADER)
    bad = split.where(F.col("reason").isNotNull()).select("data", "year", "month", "day", "reason")
    good = split.where(F.col("reason").isNull())
    append_partitioned(bad, f"{out}/quarantine", [])
    append_partitioned(B.bronze_rows(good, dailycases_schema()), f"{out}/bronze", ["year", "month", "day"])
    return spark.read.parquet(f"{out}/quarantine")


_HEADER_MATCH_SQL = " AND ".join(
    f"json_extract_string(data, '$.\"{k}\"') = '{k}'" for k in L.DAILYCASES_HEADER)
QUARANTINE_BAD_PAYLOADS_SQL = f"""
SELECT data, year, month, day, reason FROM (
  SELECT data, year, month, day,
         CASE WHEN NOT ({_IS_OBJECT_SQL}) THEN 'not_object'
              WHEN coalesce({_HEADER_MATCH_SQL}, false) THEN 'header' END AS reason
  FROM raw_zone WHERE feed = 'dailycases')
WHERE reason IS NOT NULL"""


def payload_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and top-level key: parseable payloads, payloads holding the key non-null, and the share."""
    raw = _raw(spark, root).select("feed", object_entries(F.col("data")).alias("e")).where(F.col("e").isNotNull())
    records = raw.groupBy("feed").agg(F.count(F.lit(1)).alias("records"))
    fields = (raw.select("feed", F.explode("e").alias("field", "value"))
              .groupBy("feed", "field").agg(F.count_if(~F.is_variant_null("value")).alias("present")))
    return fields.join(records, "feed").select(
        "feed", "field", "records", "present", (F.col("present") / F.col("records")).alias("share"))


PAYLOAD_FIELD_COVERAGE_SQL = f"""
WITH o AS (SELECT feed, data FROM raw_zone WHERE {_IS_OBJECT_SQL}),
r AS (SELECT feed, count(*) AS records FROM o GROUP BY feed),
k AS (SELECT feed, data, unnest(json_keys(data)) AS field FROM o)
SELECT k.feed, k.field, r.records,
       count(*) FILTER (WHERE json_type(k.data, '$."' || replace(k.field, '"', '\\"') || '"') <> 'NULL') AS present,
       count(*) FILTER (WHERE json_type(k.data, '$."' || replace(k.field, '"', '\\"') || '"') <> 'NULL')
         / r.records AS share
FROM k JOIN r USING (feed) GROUP BY k.feed, k.field, r.records"""


def raw_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct payload texts per feed and ingest date."""
    keys = ["feed", "year", "month", "day"]
    per_payload = _raw(spark, root).groupBy(*keys, "data").agg(F.count(F.lit(1)).alias("n"))
    return per_payload.groupBy(*keys).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_payloads"))


RAW_PARTITION_COUNTS_SQL = """
SELECT feed, year, month, day, count(*) AS "rows", count(DISTINCT data) AS distinct_payloads
FROM raw_zone GROUP BY ALL"""


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads landed more than once in a feed, with copies and first and last ingest date."""
    d = F.make_date("year", "month", "day")
    return (_raw(spark, root).groupBy("feed", "data")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(d).alias("first_ingest"), F.max(d).alias("last_ingest"))
            .where(F.col("copies") > 1))


DUPLICATE_PAYLOADS_SQL = """
SELECT feed, data, count(*) AS copies, min(make_date(year, month, day)) AS first_ingest,
       max(make_date(year, month, day)) AS last_ingest
FROM raw_zone GROUP BY feed, data HAVING count(*) > 1"""


def malformed_payload_share(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and ingest date: rows, rows that are not exactly one JSON object, and their share."""
    return (_raw(spark, root).groupBy("feed", "year", "month", "day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~is_json_object(F.col("data"))).alias("malformed"))
            .withColumn("share", F.col("malformed") / F.col("rows")))


MALFORMED_PAYLOAD_SHARE_SQL = f"""
SELECT feed, year, month, day, count(*) AS "rows", count(*) FILTER (WHERE NOT {_IS_OBJECT_SQL}) AS malformed,
       count(*) FILTER (WHERE NOT {_IS_OBJECT_SQL}) / count(*) AS share
FROM raw_zone GROUP BY ALL"""


# ---------------------------------------------------------------- record stream

def shard_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stream and shard: records, distinct keys, the top key and its count, share, arrival range.

    Counts per (stream, shard, key) are pre-aggregated before any shuffle, so a
    hot partition key costs one row per task.
    """
    rec = lake_table(spark, root, "stream_records")
    per_key = rec.groupBy("stream_name", "shard_id", "partition_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("approximate_arrival_ts").alias("first"),
        F.max("approximate_arrival_ts").alias("last"))
    per_shard = per_key.groupBy("stream_name", "shard_id").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_keys"),
        F.min_by("partition_key", F.struct(-F.col("n"), F.col("partition_key"))).alias("top_key"),
        F.max("n").alias("top_key_records"),
        F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"))
    # One row per shard: the stream total is a window over that small table.
    total = F.sum("records").over(Window.partitionBy("stream_name"))
    return per_shard.select("stream_name", "shard_id", "records", "distinct_keys", "top_key", "top_key_records",
                            (F.col("records") / total).alias("share"), "first_arrival", "last_arrival")


SHARD_RECORD_COUNTS_SQL = """
WITH k AS (SELECT stream_name, shard_id, partition_key, count(*) AS n FROM stream_records GROUP BY ALL),
top AS (SELECT stream_name, shard_id, partition_key AS top_key, n AS top_key_records FROM (
          SELECT *, row_number() OVER (PARTITION BY stream_name, shard_id
                                       ORDER BY n DESC, partition_key COLLATE "binary") AS r FROM k) WHERE r = 1),
s AS (SELECT stream_name, shard_id, count(*) AS records, count(DISTINCT partition_key) AS distinct_keys,
             min(approximate_arrival_ts) AS first_arrival, max(approximate_arrival_ts) AS last_arrival
      FROM stream_records GROUP BY ALL)
SELECT s.stream_name, s.shard_id, records, distinct_keys, top_key, top_key_records,
       records / sum(records) OVER (PARTITION BY s.stream_name) AS share, first_arrival, last_arrival
FROM s JOIN top USING (stream_name, shard_id)"""


def stream_feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running per-stream, per-arrival-date counts of payload kinds, kept as streaming state."""
    base = work_dir(spark, "feed-counts")
    run_to_end(R.count_payload_kinds(record_stream(spark, root), f"{base}/counts", f"{base}/checkpoint"))
    return R.latest_snapshot(spark, f"{base}/counts")


STREAM_FEED_COUNTS_SQL = """
WITH r AS (SELECT stream_name, CAST(timezone('UTC', approximate_arrival_ts) AS DATE) AS arrival_date,
                  try(decode(data)) AS text FROM stream_records)
SELECT stream_name, arrival_date, count(*) AS records,
       count(*) FILTER (WHERE text IS NOT NULL AND json_valid(text)
                        AND CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END) AS json_objects,
       count(*) FILTER (WHERE text IS NULL) AS invalid_utf8,
       count(*) FILTER (WHERE text IS NOT NULL AND NOT (json_valid(text)
                        AND CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END)) AS other
FROM r GROUP BY ALL"""


def stream_payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Daily-cases stream payloads decoded and parsed straight into the bronze layout."""
    base = work_dir(spark, "stream-parse")
    records = record_stream(spark, root).where(F.col("stream_name") == DAILYCASES_STREAM)
    parsed = R.parsed_records(records, dailycases_schema(), ["sequence_number", "approximate_arrival_ts"])
    query = (parsed.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{base}/checkpoint").option("path", f"{base}/out")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema(parsed.schema).parquet(f"{base}/out")


def land_raw_records(spark: SparkSession, root: str, stream_name: str = DAILYCASES_STREAM,
                     feed: str = DAILYCASES_FEED, as_of: date | None = None) -> DataFrame:
    """Every record of one stream landed as text in a new raw zone, which is then read back."""
    base = work_dir(spark, "raw-landing")
    run_to_end(land_raw(record_stream(spark, root), f"{base}/raw", f"{base}/checkpoint", stream_name, feed, as_of))
    return read_raw(spark, f"{base}/raw")


def file_to_bronze(spark: SparkSession, root: str, as_of: date = date(2021, 12, 31)) -> DataFrame:
    """Publish the CSV source files, land the records as raw, and build bronze: chained jobs."""
    base = work_dir(spark, "file-to-bronze")
    lines = _lines(spark, root).where(L.is_csv(F.col("file_key")))
    publish_lines(lines, f"{base}/records")
    records = read_records(spark, f"{base}/records")
    run_to_end(land_raw(records, f"{base}/raw", f"{base}/landing-checkpoint", DAILYCASES_STREAM,
                        DAILYCASES_FEED, as_of))
    run_to_end(B.build_bronze(spark, f"{base}/raw", DAILYCASES_FEED, f"{base}/bronze", f"{base}/bronze-checkpoint",
                              schema=dailycases_schema(), as_of=as_of))
    return spark.read.parquet(f"{base}/bronze")
