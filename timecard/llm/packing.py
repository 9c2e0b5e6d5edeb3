"""Packing of tokenised documents into fixed-length training sequences.

Each document is encoded and followed by one separator id. Documents longer than a sequence are cut into full
sequences, with the shorter piece first; nothing else is cut. The pieces that don't fill a sequence are dealt by hash
into shards of bounded size, and each shard is packed on its own: best fit by decreasing length, then a local search
that empties the least filled sequence into the gaps of the others. One shard wastes less than one sequence beyond
what its lengths allow.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.llm.token_ids import ID_BYTES, tokenizer_path, word_encoder
from timecard.session import cut_lineage

CAPACITY = 2048
SEPARATOR = 0
SHARD_PIECES = 16_384

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"


def cut_points(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document of `length` ids start, and its end. Only the first piece may be short."""
    return [0, *range(length % capacity or min(capacity, length), length + 1, capacity)] if length else [0]


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, end = word_encoder(path), SEPARATOR.to_bytes(ID_BYTES, "little")
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(text.as_py()) + end
            cuts = cut_points(len(ids) // ID_BYTES, capacity)
            rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a * ID_BYTES:b * ID_BYTES]))
                     for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)],
                                         names=["doc_id", "piece", "start", "length", "ids_crc32"])
    # this process goes on to other tasks, whose memory the words would take
    encoder.clear()


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each piece, by decreasing length into the fullest bin that still has room."""
    bins = np.zeros(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms is set if a bin has exactly r places left
    for at in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[at])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, count = capacity, count, count + 1
        bins[at] = own
        if room > need:
            by_room[room - need].append(own)
            rooms |= 1 << (room - need)
    return bins


def _pairs(bins: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of usable pieces that lie side by side in a bin's list: at most one for each piece and distance 1 or 2."""
    order = usable[np.argsort(bins[usable], kind="stable")]
    found = [(order[:-k], order[k:]) for k in (1, 2) if len(order) > k]
    left, right = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
    same = bins[left] == bins[right]
    return left[same], right[same]


def _best(gain: np.ndarray, room: np.ndarray) -> int | None:
    """Index of the largest positive gain that the room allows."""
    gain = np.where((gain > 0) & (gain <= room), gain, 0)
    at = int(gain.argmax()) if len(gain) else 0
    return at if len(gain) and gain[at] else None


def _improve(source: int, lengths: np.ndarray, bins: np.ndarray, room: np.ndarray) -> bool:
    """Move ids from bin `source` to a fuller one: a piece, a swap of one for one, or of one for two either way."""
    inside = np.flatnonzero(bins == source)
    # only bins at least as full: then every gain raises the sum of squared fills
    usable = np.flatnonzero((bins != source) & (room[bins] > 0) & (room[bins] <= room[source]))
    inside = inside[np.argsort(-lengths[inside])]
    targets = np.unique(bins[usable])
    left, right = _pairs(bins, usable)
    for a in inside:
        to = _best(np.full(len(targets), lengths[a]), room[targets])
        if to is not None:
            moved, back, target = [a], [], targets[to]
            break
        one = _best(lengths[a] - lengths[usable], room[bins[usable]])
        if one is not None:
            moved, back, target = [a], [usable[one]], bins[usable[one]]
            break
        two = _best(lengths[a] - lengths[left] - lengths[right], room[bins[left]])
        if two is not None:
            moved, back, target = [a], [left[two], right[two]], bins[left[two]]
            break
    else:
        for a, b in zip(*np.triu_indices(len(inside), 1)):
            one = _best(lengths[inside[a]] + lengths[inside[b]] - lengths[usable], room[bins[usable]])
            if one is not None:
                moved, back, target = [inside[a], inside[b]], [usable[one]], bins[usable[one]]
                break
        else:
            return False
    gain = lengths[moved].sum() - lengths[back].sum()
    bins[moved], bins[back] = target, source
    room[target] -= gain
    room[source] += gain
    return True


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty the least filled bins into the gaps of the others for as long as exchanges help.

    Every exchange raises the sum of squared fills, so the search ends. It stops early when the number of bins equals
    the lower bound that the total length gives.
    """
    bins = bins.copy()
    room = capacity - np.bincount(bins, weights=lengths).astype(np.int64) if len(bins) else np.zeros(0, np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    while np.count_nonzero(room < capacity) > fewest:
        source = int(np.where(room < capacity, room, -1).argmax())
        while room[source] < capacity and _improve(source, lengths, bins, room):
            pass
        if room[source] < capacity:
            break
    return bins


def _pack_shard(shard: pd.DataFrame, capacity: int) -> pd.DataFrame:
    shard = shard.sort_values(["doc_id", "piece"], ignore_index=True)
    lengths = shard["length"].to_numpy()
    bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    _, first = np.unique(bins[order], return_index=True)
    offset = np.empty(len(shard), dtype=np.int64)
    offset[order] = before - np.repeat(before[first], np.diff(np.append(first, len(shard))))
    return shard.assign(sequence_id=shard["shard"].astype("int64") * (1 << 32) + bins, offset=offset).drop(columns="shard")


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents into sequences of at most `capacity` ids. `docs` needs doc_id and text.

    Returns one row for each piece: doc_id, piece (from 0), start (ids of its document before it), length, ids_crc32 (of
    its ids as little-endian unsigned 32-bit numbers), sequence_id and offset (its place there, without gaps). A null or
    empty text is a document of one separator. Rows with a null or repeated doc_id are packed like any others.
    """
    pieces = cut_lineage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                         .mapInArrow(functools.partial(_pieces, path=path, capacity=capacity), PIECE_SCHEMA))
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)).cast("int")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return _pack_shard(rows, capacity)

    return pieces.withColumn("shard", shard).groupBy("shard").applyInPandas(pack, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack the whole documents table into sequences of CAPACITY ids."""
    return pack_documents(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
