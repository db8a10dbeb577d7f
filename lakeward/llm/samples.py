"""Bounded training samples: the only rows that reach the driver, chosen alike at every size."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(column: str, folds: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> pd.DataFrame:
    """Texts of at most ``rows`` documents of each label, as (text, label, ...).

    ``labels`` has doc_id, label and any further columns to keep.  Rows are taken in the
    order of a hash of doc_id, so the choice depends on neither file order nor size.
    """
    chosen = []
    for label in [r.label for r in labels.select("label").distinct().orderBy("label").collect()]:
        of = labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen.append(of.toPandas())
    if not chosen:
        return pd.DataFrame({"text": [], "label": []})
    chosen = pd.concat(chosen).drop_duplicates("doc_id")
    ids = [int(i) for i in chosen["doc_id"]]
    texts = docs.where(F.col("doc_id").isin(ids)).select("doc_id", "text").toPandas().drop_duplicates("doc_id")
    return texts.merge(chosen, on="doc_id").sort_values("doc_id").reset_index(drop=True)
