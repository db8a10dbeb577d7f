"""Tables of bits that tell which 64-bit keys occur often: of one fixed size, so every task can hold one.

A set bit may also stand for other keys, so a table says "maybe" or "no"; what it lets through
is compared in full later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a table, as a power of two: 2**26 bits are 8 MB.
BITS = 26


def frequency_tables(keys: DataFrame, above: list[int]) -> list[np.ndarray]:
    """For each bound in ``above``, a table of the keys whose counts add up to more: ``keys`` has key and n (longs).

    The tables are built in slices of 32,768 bits and only these reach the Spark driver.
    """
    counts = keys.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > min(above))
    # The lowest bits, as keys that are the smallest of several hashes have much the same upper ones.
    place = F.col("key").bitwiseAND((1 << BITS) - 1) + 1
    bits = [F.expr(f"bitmap_construct_agg(bit) filter (where n > {n})").alias(f"above{i}") for i, n in enumerate(above)]
    slices = counts.select("n", F.bitmap_bucket_number(place).alias("slice"), F.bitmap_bit_position(place).alias("bit")).groupBy("slice").agg(*bits)
    tables = [np.zeros(1 << BITS - 3, np.uint8) for _ in above]
    for row in slices.collect():
        for i, table in enumerate(tables):
            if row[f"above{i}"]:
                part = np.frombuffer(row[f"above{i}"], np.uint8)
                table[(row.slice - 1) * len(part):row.slice * len(part)] = part
    return tables


def maybe_in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key of the table, and for some others."""
    at = keys.view(np.int64) & ((1 << BITS) - 1)
    return (table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
