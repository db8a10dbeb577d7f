"""Batch and streaming sinks of the lake."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.runs import RUN_COLUMNS, TableId, run_columns
from lakeward.sources.files import RESULT_FOLDERS


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def write_raw(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append JSON files partitioned by feed and ingest date, one checkpoint per query."""
    writer = (stream.writeStream.format("json").outputMode("append")
              .partitionBy("feed", "year", "month", "day")
              .option("checkpointLocation", checkpoint).option("path", root))
    return _trigger(writer, trigger).start()


def write_bronze(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                 format: str = "parquet") -> StreamingQuery:
    """Append the parsed table partitioned by ingest date; exactly-once through the sink log."""
    writer = (stream.writeStream.format(format).outputMode("append")
              .partitionBy("year", "month", "day")
              .option("checkpointLocation", checkpoint).option("path", root))
    return _trigger(writer, trigger).start()


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether the folder or file at ``path`` exists, in any store Spark can write to."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to the new folder ``path``, which appears complete or not at all.

    Nothing happens when the folder is there already, so a job that was stopped can repeat the
    call.  One job at a time may write it.
    """
    spark = df.sparkSession
    if folder_exists(spark, path):
        return
    parent, name = path.rstrip("/").rsplit("/", 1)
    draft = f"{parent}/_draft-{uuid.uuid4().hex}"
    df.write.parquet(draft)
    fs_path = spark._jvm.org.apache.hadoop.fs.Path
    if not fs_path(draft).getFileSystem(spark._jsc.hadoopConfiguration()).rename(fs_path(draft), fs_path(path)):
        raise OSError(f"cannot move finished data to {path}")


def add_runs(df: DataFrame, root: str, name: str) -> None:
    """Add each run's rows of ``df`` as the one file ``<name>.parquet`` in that run's folder below ``root``.

    A run's folder is named by its run columns, which ``df`` holds.  Files that are there already
    stay as they are, so repeating a job that was stopped between or during its writes adds what
    is missing and nothing twice.  One run's results are small, so one task writes each file.
    """
    spark = df.sparkSession
    fs_path = spark._jvm.org.apache.hadoop.fs.Path
    draft = fs_path(f"{root.rstrip('/')}/_draft-{uuid.uuid4().hex}")
    fs = draft.getFileSystem(spark._jsc.hadoopConfiguration())
    df.repartition(*RUN_COLUMNS).write.partitionBy(*RUN_COLUMNS).parquet(draft.toString())
    start = len(fs.makeQualified(draft).toString()) + 1
    files = fs.listFiles(draft, True)
    while files.hasNext():
        file = files.next().getPath()
        run = file.getParent().toString()[start:]
        if not run or not file.getName().endswith(".parquet"):
            continue
        target = fs_path(fs_path(fs_path(root), run), f"{name}.parquet")
        if not fs.exists(target):
            fs.mkdirs(target.getParent())
            if not fs.rename(file, target):
                raise OSError(f"cannot move finished results to {target.toString()}")
    fs.delete(draft, True)


def run_file(run_ts: datetime) -> str:
    """File name of a run's results, to the second, as the run columns stop at the minute."""
    return run_ts.strftime("run-%Y%m%dT%H%M%S")


def write_results(df: DataFrame, root: str, kind: str, table_id: TableId, run_ts: datetime) -> None:
    """Add one run's results under ``<kind folder>/team=/dataset=/table=/year=/month=/day=/hour=/min=``.

    A call with the same identity and run time, to the second, repeats that run: what it has
    stored already stays as it is.
    """
    add_runs(df.withColumns(run_columns(table_id, run_ts)), f"{root.rstrip('/')}/{RESULT_FOLDERS[kind]}", run_file(run_ts))


def append_partitioned(df: DataFrame, path: str, partition_by: list[str], clustered: bool = False) -> None:
    """Append ``df`` as Parquet partitioned by ``partition_by``; a failed write fails the job.

    ``clustered`` first gathers each partition's rows in one task, so a small
    result table (metric states, run results) gets one file per partition
    instead of one per task and partition.  Large tables leave it off, so a
    big partition is still written by many tasks.
    """
    if clustered and partition_by:
        df = df.repartition(*partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
