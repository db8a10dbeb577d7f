"""Raw landing: every record of one stream as text in the date-partitioned raw zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.text import decode_utf8
from lakeward.sources.sinks import write_raw


def ingest_date(as_of: date | Column | None = None) -> Column:
    """The ingest date: ``as_of`` when given, a date or a column of the rows, else the processing date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")


def stamp_ingest_date(df: DataFrame, as_of: date | Column | None = None) -> DataFrame:
    """Add integer ``year``, ``month``, ``day`` of the ingest date."""
    d = ingest_date(as_of)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def tag_feed(df: DataFrame, feed: str, name: str = "feed") -> DataFrame:
    """Add a constant feed tag column."""
    return df.withColumn(name, F.lit(feed))


def raw_rows(records: DataFrame, stream_name: str | None, feed: str, as_of=None) -> DataFrame:
    """Records of ``stream_name`` as raw-zone rows (data, feed, year, month, day); batch or stream."""
    if stream_name is not None:
        records = records.where(F.col("stream_name") == stream_name)
    rows = tag_feed(stamp_ingest_date(records, as_of), feed)
    return rows.select(decode_utf8(F.col("data")).alias("data"), "feed", "year", "month", "day")


def land_raw(records: DataFrame, root: str, checkpoint: str, stream_name: str | None, feed: str,
             as_of=None, trigger: dict | None = None) -> StreamingQuery:
    """Start the landing stream: decode, tag, stamp and append JSON files partitioned by feed and date."""
    return write_raw(raw_rows(records, stream_name, feed, as_of), root, checkpoint, trigger)
