"""Files of token ids in Simple-8b coding.

A folder of Parquet files holds the ids of all documents in ascending doc_id order. Each row is a group of whole
documents: their ids and lengths, the coded ids as 64-bit little-endian words, and where each block of BLOCK_IDS ids
starts among the words, so that all blocks are decoded at once or any one alone.

The top four bits of a word are its selector: how many ids it packs and in how many bits each. Selector 0 is an escape
for an id of more than 60 bits, which follows as a word of its own. The last word of a block may have places to spare.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecard.llm.token_ids import ID_BYTES, tokenizer_path, word_encoder
from timecard.session import scratch_path

BLOCK_IDS = 1024
GROUP_IDS = 1 << 18
END_ID = 2
# Ids in a word, by selector; each takes 60 // count bits. Selector 0 is the escape.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

GROUP_SCHEMA = ("part int, first long, doc_ids array<long>, lengths array<long>, "
                "block_words array<long>, words binary")


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code ids as 64-bit words; also return at which word each block of BLOCK_IDS ids starts."""
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    blocks = -(-len(ids) // BLOCK_IDS)
    grid = np.zeros((blocks, BLOCK_IDS + 60), dtype=np.uint64)
    grid[:, :BLOCK_IDS].flat[:len(ids)] = ids
    size = np.full(blocks, BLOCK_IDS)
    size[-1] = len(ids) - BLOCK_IDS * (blocks - 1)

    # the largest of the next `count` ids at every place, from the maxima over fewer
    selector = np.zeros((blocks, BLOCK_IDS), dtype=np.int8)
    widest, had = grid, 1
    for number, count in enumerate(COUNTS.tolist()):
        if number and count > had:
            widest = np.maximum(widest[:, :widest.shape[1] - (count - had)], widest[:, count - had:])
            had = count
        if number:
            selector[widest[:, :BLOCK_IDS] < np.uint64(1 << (60 // count))] = number

    # all blocks step from word to word together
    at, live, steps = np.zeros(blocks, dtype=np.int64), np.arange(blocks), []
    while len(live):
        steps.append((live, at[live]))
        at[live] += COUNTS[selector[live, at[live]]]
        live = live[at[live] < size[live]]
    block, place = (np.concatenate([s[i] for s in steps]) for i in (0, 1))
    order = np.lexsort([place, block])
    block, place = block[order], place[order]
    chosen = selector[block, place].astype(np.int64)

    position = np.arange(len(block)) + np.cumsum(chosen == 0) - (chosen == 0)
    words = np.zeros(len(block) + np.count_nonzero(chosen == 0), dtype=np.uint64)
    for number in range(1, len(COUNTS)):
        own = np.flatnonzero(chosen == number)
        if not len(own):
            continue
        word, bits = np.full(len(own), number << 60, dtype=np.uint64), 60 // int(COUNTS[number])
        for k in range(COUNTS[number]):
            word |= grid[block[own], place[own] + k] << np.uint64(bits * k)
        words[position[own]] = word
    own = np.flatnonzero(chosen == 0)
    words[position[own] + 1] = grid[block[own], place[own]]
    return words, position[np.searchsorted(block, np.arange(blocks))]


def decode_ids(words: np.ndarray, block_words: np.ndarray, length: int) -> np.ndarray:
    """The `length` ids that `encode_ids` coded."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    for at in np.flatnonzero(chosen == 0):
        raw[at + 1:at + 2] = not raw[at]
    counts = np.where(raw, 0, COUNTS[np.where(raw, 0, chosen)])
    before = np.cumsum(counts) - counts
    block = np.searchsorted(block_words, np.arange(len(words)), side="right") - 1
    place = before - before[block_words][block] + block * BLOCK_IDS
    end = np.minimum((block + 1) * BLOCK_IDS, length)
    ids = np.zeros(length, dtype=np.uint64)
    for number in range(1, len(COUNTS)):
        own, bits = np.flatnonzero((chosen == number) & ~raw), 60 // int(COUNTS[number])
        for k in range(COUNTS[number]) if len(own) else ():
            inside = own[place[own] + k < end[own]]
            ids[place[inside] + k] = (words[inside] >> np.uint64(bits * k)) & np.uint64((1 << bits) - 1)
    own = np.flatnonzero((chosen == 0) & ~raw)
    ids[place[own]] = words[own + 1]
    return ids


def _group(part: int, first: int, docs: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join([d[1] for d in docs]), dtype="<u4")
    words, block_words = encode_ids(ids)
    lists = ([d[0] for d in docs], [len(d[1]) // ID_BYTES for d in docs], block_words)
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([first], pa.int64()),
         *(pa.array([x], pa.list_(pa.int64())) for x in lists), pa.array([words.astype("<u8").tobytes()], pa.binary())],
        names=["part", "first", "doc_ids", "lengths", "block_words", "words"])


def _write_groups(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder, end = word_encoder(path), END_ID.to_bytes(ID_BYTES, "little")
    part, first, size, docs = TaskContext.get().partitionId(), 0, 0, []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            docs.append((doc_id, encoder.encode(text.as_py()) + end))
            size += len(docs[-1][1]) // ID_BYTES
            if size >= GROUP_IDS:
                yield _group(part, first, docs)
                first, size, docs = first + size, 0, []
    if docs:
        yield _group(part, first, docs)


def write_token_files(docs: DataFrame, path: str, out: str) -> None:
    """Encode the whole texts of `docs` (doc_id, text) and write their ids to the folder `out`, by ascending doc_id.

    Each document's ids end with END_ID; a null or empty text has only that. Rows without doc_id come first, and rows
    that repeat one are ordered by their text.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(functools.partial(_write_groups, path=path), GROUP_SCHEMA).write.parquet(out)


def _read_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"])
            ids = decode_ids(np.frombuffer(row["words"], "<u8"), np.array(row["block_words"]), int(lengths.sum()))
            data, ends = ids.astype("<u4").tobytes(), np.cumsum(lengths)
            checks = [zlib.crc32(data[(e - n) * ID_BYTES:e * ID_BYTES]) for e, n in zip(ends.tolist(), row["lengths"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(row["first"] + ends - lengths), pa.array(lengths), pa.array(checks, pa.int64())],
                names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the files hold of each document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    groups = spark.read.schema(GROUP_SCHEMA).parquet(folder)
    # one row for each part that was written
    parts = groups.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x)).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    found = groups.mapInArrow(_read_groups, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return (found.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the ids of the whole documents table to a new folder under the shared one, and read them back."""
    out = scratch_path(spark, "token-ids")
    write_token_files(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"), out)
    return read_token_files(spark, out)
