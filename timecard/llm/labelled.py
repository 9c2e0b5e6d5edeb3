"""Labelled documents for fitting classifiers, with a fixed fifth of all documents held out."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting: the CRC-32 of its id's digits is a multiple of five."""
    return F.coalesce(F.crc32(doc_id.cast("long").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitting_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pd.DataFrame:
    """Texts and labels (0 or 1) of at most `per_class` documents of each class, taken by the hash of their ids.

    Only labelled documents that aren't held out are read. The result is small enough for the driver by its bound.
    """
    known = (labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
             .where("doc_id is not null and label in (0, 1)").where(~held_out(F.col("doc_id"))))
    known = known.join(docs.select(F.col("doc_id").cast("long")).distinct(), "doc_id", "left_semi")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [known.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    return rows.toPandas().sort_values(["doc_id", "label", "text"], ignore_index=True)[["text", "label"]]
