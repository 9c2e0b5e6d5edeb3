"""MinHash fingerprints of whole texts, and pairs of similar texts found through them.

SAMPLES universal hash functions run over a text's distinct five-word shingles; the smallest value of each is one
sample. A fingerprint keeps one byte of each sample. The share of equal bytes, less what chance gives, estimates the
Jaccard similarity of two texts' shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecard.llm.shingles import mix, shingle_sets
from timecard.session import cut_lineage

SAMPLES = 128
BANDS = 32
MIN_PERCENT = 75
CHUNK = 256

_rng = np.random.default_rng(17)
_MULTIPLY = _rng.integers(1, 1 << 31, size=SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _rng.integers(0, 1 << 32, size=SAMPLES, dtype=np.uint32)

COMPARED_SCHEMA = ("part int, edge string, text string, doc_id long, n_chars long, edited_sha256 string, "
                   "fingerprint binary, edited_fingerprint binary, near_edited double, near_next double")


def samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over 64-bit shingle hashes; zeros for an empty set."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    if not len(high):
        return np.zeros(SAMPLES, dtype=np.uint32)
    return np.min([((high[at:at + 512, None] ^ _FLIP) * _MULTIPLY).min(axis=0) for at in range(0, len(high), 512)], axis=0)


def fingerprints(texts: Sequence[str | None]) -> np.ndarray:
    """One row of SAMPLES bytes for each text. Texts without words share one fingerprint."""
    rows = [mix(samples(s).astype(np.uint64)) for s in shingle_sets(texts)]
    return (np.array(rows, dtype=np.uint64).reshape(len(rows), SAMPLES) >> np.uint64(56)).astype(np.uint8)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity (0 to 1) that rows of fingerprints suggest."""
    return np.clip(((left == right).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)


def edited_text(text: str, following: str) -> str:
    """`text` with its second half replaced by as many characters from the start of `following`, or all of it."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(part: int, rows: list[tuple[int | None, str]], edge: str | None = None) -> pa.RecordBatch:
    """Compare all rows but the last with their edited texts and with the rows that follow them."""
    texts = [text for _, text in rows]
    edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
    own, changed = fingerprints(texts), fingerprints(edited)
    n = len(edited)
    columns = [[part] * n, [edge] * n, [None] * n, [d for d, _ in rows[:-1]], [len(t) for t in texts[:-1]],
               [hashlib.sha256(t.encode()).hexdigest() for t in edited], [r.tobytes() for r in own[:-1]],
               [r.tobytes() for r in changed], likeness(own[:-1], changed), likeness(own[:-1], own[1:])]
    return _batch(columns)


def _batch(columns: list) -> pa.RecordBatch:
    types = [pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(),
             pa.float64(), pa.float64()]
    names = [field.split()[0] for field in COMPARED_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _edge(part: int, edge: str, row: tuple[int | None, str]) -> pa.RecordBatch:
    return _batch([[part], [edge], [row[1]], [row[0]], *([None] for _ in range(6))])


def _compare_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of one sorted part; its first and last text are returned for the parts next to it."""
    part, rows, begun = TaskContext.get().partitionId(), [], False
    for batch in batches:
        for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not begun:
                yield _edge(part, "first", row)
                begun = True
            rows.append(row)
            if len(rows) > CHUNK:
                yield _compare(part, rows)
                rows = rows[-1:]
    if len(rows) > 1:
        yield _compare(part, rows)
    if rows:
        yield _edge(part, "last", rows[-1])


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns)):
            yield _compare(0, [(doc_id, text), (None, following)])


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text of `docs` (doc_id, text), and its edited text, by ascending doc_id.

    A text is edited by `edited_text` with the next document's; the first follows the last. Returns doc_id, n_chars,
    edited_sha256, fingerprint and edited_fingerprint (hexadecimal), near_edited and near_next (similarity to the edited
    text and to the next document's). Null texts count as empty. Rows without doc_id come first; rows that repeat one are
    ordered by text. Equal texts have equal fingerprints.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    found = cut_lineage(docs.select(F.col("doc_id").cast("long"), text).repartitionByRange("doc_id")
                        .sortWithinPartitions("doc_id", "text").mapInArrow(_compare_part, COMPARED_SCHEMA))
    # two rows for each part: its last text meets the first one of the next part, and the last part's that of the first
    first = found.where("edge = 'first'").select("part", F.col("text").alias("following"))
    order = Window.orderBy("part")
    after = first.select("part").select(F.lead("part").over(order).alias("next"), "part",
                                        F.min("part").over(order).alias("lowest"))
    joints = (found.where("edge = 'last'").select("part", "doc_id", "text").join(after, "part")
              .select("doc_id", "text", F.coalesce("next", "lowest").alias("part")).join(first, "part")
              .select("doc_id", "text", "following").mapInArrow(_compare_edges, COMPARED_SCHEMA))
    return found.where("edge is null").union(joints).select(
        "doc_id", "n_chars", "edited_sha256", *(F.lower(F.hex(c)).alias(c) for c in ("fingerprint", "edited_fingerprint")),
        "near_edited", "near_next")


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(1).to_pylist()))
        rows = np.array([samples(s) for s in sets], dtype=np.uint64).reshape(len(sets), BANDS, -1)
        place = np.arange(1, rows.shape[2] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        keys = mix((mix(rows + place)).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([k if len(s) else [] for k, s in zip(keys, sets)], pa.list_(pa.int64())),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["doc_id", "bands", "shingles"])


def similar_documents(queries: DataFrame, docs: DataFrame) -> DataFrame:
    """For each query text (doc_id, text), the documents whose shingle sets are at least MIN_PERCENT per cent alike.

    Candidates share a band of samples; their Jaccard similarity is then computed on the full sets. Returns query_id,
    doc_id and similarity, without pairs of equal ids. Texts without words match nothing.
    """
    schema = "doc_id long, bands array<long>, shingles array<long>"
    left, right = (cut_lineage(d.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropDuplicates()
                               .where("doc_id is not null").mapInArrow(_banded, schema)) for d in (queries, docs))
    pairs = (left.select(F.col("doc_id").alias("query_id"), F.explode("bands").alias("band"))
             .join(right.select("doc_id", F.explode("bands").alias("band")), "band")
             .where("query_id <> doc_id").select("query_id", "doc_id").distinct())
    both = F.size(F.array_intersect("a", "b"))
    return (pairs.join(left.select(F.col("doc_id").alias("query_id"), F.col("shingles").alias("a")), "query_id")
            .join(right.select("doc_id", F.col("shingles").alias("b")), "doc_id")
            .withColumn("shared", both).withColumn("joint", F.size("a") + F.size("b") - F.col("shared"))
            .where(100 * F.col("shared") >= MIN_PERCENT * F.col("joint"))
            .select("query_id", "doc_id", (F.col("shared") / F.col("joint")).alias("similarity")))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of the whole documents table."""
    return compare_neighbours(spark.read.parquet(f"{base}/documents.parquet"))
