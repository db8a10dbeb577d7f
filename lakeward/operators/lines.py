"""Source files as lines: CSV rows, text payloads, inventories, numbering and records.

Lines arrive as (file_key, line_no, line).  A file is CSV when its key ends in
``.csv`` (any case); line 1 of a CSV file is its header.  Lines are cleaned of
one leading byte-order mark and one trailing carriage return before use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.text import clean_line, csv_fields, csv_raw_fields, strip_cr
from lakeward.session import cut_lineage

# Header of the daily-cases CSV feed, in file order.
DAILYCASES_HEADER = ["report_date", "area_code", "area_name", "parent_area", "country", "updated_at", "lat",
                     "lon", "confirmed", "deaths", "recovered", "active", "tests_done", "incidence_rate",
                     "fatality_ratio", "note"]
CHUNK_SIZE = 50_000
BATCH_SIZE = 500


def is_csv(file_key: Column) -> Column:
    return F.lower(file_key).endswith(".csv")


def csv_rows(lines: DataFrame, header: list[str]) -> DataFrame:
    """One row per CSV data line: file_key, line_no and one text column per header field.

    Line 1 and blank lines give no row; the i-th field goes to the i-th column,
    an empty or missing field is null and surplus fields are dropped.
    """
    clean = clean_line(F.col("line"))
    data = lines.where(is_csv(F.col("file_key")) & (F.col("line_no") != 1)).withColumn("__clean", clean)
    data = data.where(F.col("__clean") != "").withColumn("__f", csv_fields(F.col("__clean")))
    return data.select("file_key", "line_no",
                       *[F.get(F.col("__f"), i).alias(name) for i, name in enumerate(header)])


def text_payloads(lines: DataFrame) -> DataFrame:
    """One payload per non-empty line of the non-CSV files, without its trailing carriage return."""
    data = strip_cr(F.col("line"))
    return (lines.where(~is_csv(F.col("file_key"))).select("file_key", "line_no", data.alias("data"))
            .where(F.col("data") != ""))


def source_inventory(lines: DataFrame, header: list[str]) -> DataFrame:
    """Per file: format, lines, blank lines, header lines, short and long rows, records to publish."""
    clean = clean_line(F.col("line"))
    csv = is_csv(F.col("file_key"))
    header_text = ",".join(header)
    staged = lines.select("file_key", "line_no", csv.alias("csv"), clean.alias("clean"))
    blank = F.col("clean") == ""
    body = F.col("csv") & ~blank & (F.col("line_no") != 1)
    width = F.size(csv_raw_fields(F.col("clean")))
    return staged.groupBy("file_key").agg(
        F.when(F.max(F.col("csv").cast("int")) == 1, "csv").otherwise("text").alias("format"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(F.col("csv") & (F.col("clean") == header_text)).alias("header_lines"),
        F.count_if(body & (width < len(header))).alias("short_rows"),
        F.count_if(body & (width > len(header))).alias("long_rows"),
        F.count_if(~blank & ~(F.col("csv") & (F.col("line_no") == 1))).alias("records"),
    )


def number_rows(df: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``ordinal``, 1..N over the whole of ``df`` in ``order_cols`` order, without gaps.

    Rows are range-partitioned on the order and sorted within each range; each
    row's position in its range plus the row count of all earlier ranges gives
    its ordinal.  Only one count per range reaches a single task, never the
    rows.  The ranged rows are checkpointed so the numbering stays the same if
    part of the job is recomputed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # One row per range partition: a bounded broadcast.
    out = ranged.join(F.broadcast(offsets), "__pid")
    ordinal = F.col("__offset") + (F.col("__mid") - F.col("__first")) + 1
    return out.withColumn("ordinal", ordinal.cast("bigint")).drop("__pid", "__mid", "__n", "__first", "__offset")


def assign_batches(df: DataFrame, order_by: list[str], chunk_size: int = CHUNK_SIZE,
                   batch_size: int = BATCH_SIZE) -> DataFrame:
    """Global ordinal plus ``chunk_id`` and ``batch_id``: fixed-size cuts with no row lost at a border."""
    numbered = number_rows(df, order_by)
    return numbered.withColumns({
        "chunk_id": F.floor((F.col("ordinal") - 1) / chunk_size).cast("bigint"),
        "batch_id": F.floor((F.col("ordinal") - 1) / batch_size).cast("bigint"),
    })


def header_names(fields: Column) -> Column:
    """Usable JSON keys for header fields: an empty name becomes ``_c`` and its position from 0.

    When names repeat, every name gets ``_`` and its position, so that no value is lost.
    """
    named = F.transform(fields, lambda x, i: F.coalesce(x, F.concat(F.lit("_c"), i.cast("string"))))
    numbered = F.transform(named, lambda x, i: F.concat(x, F.lit("_"), i.cast("string")))
    return F.when(F.size(F.array_distinct(named)) == F.size(named), named).otherwise(numbered)


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_key, header names) from line 1 of every CSV file whose first line is not blank."""
    clean = clean_line(F.col("line"))
    first = lines.where(is_csv(F.col("file_key")) & (F.col("line_no") == 1) & (clean != ""))
    return first.groupBy("file_key").agg(F.min(clean).alias("__line")).select(
        "file_key", header_names(csv_fields(F.col("__line"))).alias("__header"))


def payload_records(lines: DataFrame, header: list[str] | None = None) -> DataFrame:
    """The records a file publishes: (file_key, line_no, data text).

    CSV lines become JSON objects keyed by the file's header (or ``header``
    when given), empty and missing fields as null; other lines pass through.
    Blank lines and CSV line 1 are skipped.  Rows of a CSV file without a
    header line keep all their fields, named ``_c0``, ``_c1`` and so on.

    One file may hold half of all lines; its headers are one small row per
    file, which adaptive execution measures and broadcasts, or else splits the
    hot file's partition.
    """
    clean = clean_line(F.col("line"))
    csv = is_csv(F.col("file_key"))
    data = (lines.select("file_key", "line_no", csv.alias("__csv"), clean.alias("__clean"))
            .where((F.col("__clean") != "") & ~(F.col("__csv") & (F.col("line_no") == 1))))
    if header is None:
        data = data.join(file_headers(lines), "file_key", "left")
    else:
        data = data.withColumn("__header", F.array(*[F.lit(h) for h in header]))
    data = data.withColumn("__fields", F.when(F.col("__csv"), csv_fields(F.col("__clean"))))
    fields = F.col("__fields")
    names = F.coalesce(F.col("__header"), header_names(F.transform(fields, lambda x: F.lit(None).cast("string"))))
    as_json = F.to_json(F.map_from_arrays(names, F.transform(names, lambda x, i: F.get(fields, i))))
    text = F.when(F.col("__csv"), as_json).otherwise(F.col("__clean"))
    return data.select("file_key", "line_no", text.alias("data"))


def to_envelopes(records: DataFrame, key: Column | None = None) -> DataFrame:
    """Pair each payload with a partition key (a random version-4 UUID by default) as bytes."""
    return records.withColumns({
        "partition_key": key if key is not None else F.expr("uuid()"),
        "data": F.encode(F.col("data"), "UTF-8"),
    })
