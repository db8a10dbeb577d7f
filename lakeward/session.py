"""Session helpers: shared work folders and lake table paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, taken from the checkpoint setting.

    Work files and streaming checkpoints live below it, so they survive the
    loss of any executor.  A local session that names no checkpoint folder gets
    one of its own; on a cluster the setting ``spark.checkpoint.dir`` is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="lakeward-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakeward/{name}-{uuid.uuid4().hex}"


def small_batches(spark: SparkSession) -> None:
    """Let rows pass to and from Python in batches of about 4 MB, unless the session sets a size.

    An executor holds several copies of a batch per core outside its heap, and with long
    texts Spark's own limits let a batch grow to tens of megabytes.
    """
    if not spark.conf.get(BATCH_BYTES, None):
        spark.conf.set(BATCH_BYTES, str(4 << 20))


def lake_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the lake table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in a new shared folder and read it back.

    Used where a result is read more than once or must stay identical if part
    of the job is recomputed after an executor loss.  Unlike an eager
    ``checkpoint()`` of an unpersisted plan, which runs the plan once to count
    and again to save, this computes ``df`` exactly once.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
