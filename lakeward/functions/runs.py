"""Run identity of a quality job: table identity plus the minute it ran."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

IDENTITY_COLUMNS = ("team", "dataset", "table")
TIME_COLUMNS = ("year", "month", "day", "hour", "min")
RUN_COLUMNS = IDENTITY_COLUMNS + TIME_COLUMNS


@dataclass(frozen=True)
class TableId:
    team: str
    dataset: str
    table: str


def run_partitions(run_ts: datetime) -> dict[str, str]:
    """Zero-padded time parts of a run; seconds are dropped."""
    return {
        "year": run_ts.strftime("%Y"),
        "month": run_ts.strftime("%m"),
        "day": run_ts.strftime("%d"),
        "hour": run_ts.strftime("%H"),
        "min": run_ts.strftime("%M"),
    }


def run_columns(table_id: TableId, run_ts: datetime) -> dict[str, Column]:
    values = {"team": table_id.team, "dataset": table_id.dataset, "table": table_id.table}
    values.update(run_partitions(run_ts))
    return {k: F.lit(v) for k, v in values.items()}


def run_number() -> Column:
    """Sortable number of a run's time, comparing the parts as integers so padding does not matter.

    A run part that is not a number gives a null run number, so such a row never counts as newest.
    """
    y, mo, d, h, mi = (F.col(c).try_cast("bigint") for c in TIME_COLUMNS)
    return y * 100000000 + mo * 1000000 + d * 10000 + h * 100 + mi


def run_time_from_number(run_no: Column) -> Column:
    """TIMESTAMP (no time zone) of a run number, seconds zero."""
    return F.make_timestamp_ntz(
        (run_no / 100000000).cast("int"),
        (run_no / 1000000 % 100).cast("int"),
        (run_no / 10000 % 100).cast("int"),
        (run_no / 100 % 100).cast("int"),
        (run_no % 100).cast("int"),
        F.lit(0),
    )


def suggestion_key(table_id: TableId, column: Column, n: Column, table: Column | None = None) -> Column:
    """``##team##dataset##table##column##n``; null when the column name is null.

    ``table`` overrides the identity's table name per row, as for per-partition runs.
    """
    table = table if table is not None else F.lit(table_id.table)
    return F.concat(
        F.lit(f"##{table_id.team}##{table_id.dataset}##"), table, F.lit("##"),
        column, F.lit("##"), n.cast("string"),
    )


def table_key(table_id: TableId, table: Column | None = None) -> Column:
    """``team-dataset-table``, with ``table`` overriding the table name per row when given."""
    table = table if table is not None else F.lit(table_id.table)
    return F.concat(F.lit(f"{table_id.team}-{table_id.dataset}-"), table)
