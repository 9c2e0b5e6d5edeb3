"""Corpus preparation in four stages: drop toxic texts, drop poor ones, keep one of each near-duplicate group, pack.

Each stage takes (spark, docs, base), where docs has the columns of the documents table and base is the folder with the
labels, and returns a DataFrame. Every stage's result is written and read again, so a stop costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.llm import quality, toxicity
from timecard.llm.near_duplicates import near_duplicates
from timecard.llm.packing import pack_documents
from timecard.llm.token_ids import tokenizer_path
from timecard.session import scratch_path


def _where_text(docs: DataFrame, keep: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows of `docs` whose own text `keep` accepts, whatever their ids are."""
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                yield part.filter(pa.array(keep(part.column(at).to_pylist()), pa.bool_()))
    return docs.mapInArrow(kept, docs.schema)


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    weights = toxicity.fitted_weights(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return _where_text(docs, lambda texts: toxicity.text_scores(texts, weights) < toxicity.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    model = quality.fitted_vote(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return _where_text(docs, lambda texts: model.scores(texts) >= quality.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group: that with the smallest doc_id, or any if none has one.

    Rows are told apart by a number of their own, since ids can be missing or repeated. It is written with them, as the
    rows are read several times.
    """
    path = scratch_path(spark, "numbered")
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_number"))
    kept = (groups.select(F.col("doc_id").alias("row_number"), "component_id")
            .join(rows.select("row_number", "doc_id"), "row_number")
            .groupBy("component_id").agg(first.alias("first")).select("first.row_number"))
    return rows.join(kept, "row_number", "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near_duplicates", drop_near_duplicates), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `sf_dir`; the result is the packed pieces."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
