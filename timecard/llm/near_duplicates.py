"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on the full shingle sets.

A document is the set of its distinct five-word shingles (`timecard.llm.shingles`). Two documents are linked when
their sets' Jaccard similarity is at least `MIN_PERCENT` per cent. The search goes like this:

1. Documents with equal sets form one class, which has a number of its own. Its smallest id stands for it in links.
2. 128 MinHash samples of each set give 32 bands of four. Classes that share a band are candidates; a pair at the
   threshold shares none once in 200,000 times.
3. The samples are also folded into a parity bitmap, the odd sketch. The number of differing bits of two sketches
   estimates the similarity, and pairs far below the threshold go no further.
4. Links are confirmed on full sets. In bands shared by many classes this happens in blocks inside the tasks, which
   return a spanning forest of the links and never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.llm.components import connected_components
from timecard.llm.shingles import mix, shingle_sets
from timecard.session import cut_lineage

MIN_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 1024
# Estimated similarity under which a pair is given up: about 4.5 standard errors below the threshold.
SKETCH_FLOOR = 0.55
# Bands with more classes than this are compared in blocks of BLOCK classes instead of pair by pair.
PAIRWISE_MAX = 24
BLOCK = 256

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"

_rng = np.random.default_rng(7)
_MULTIPLY = _rng.integers(1, 1 << 31, size=SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _rng.integers(0, 1 << 32, size=SAMPLES, dtype=np.uint32)
_BAND_FACTORS = _rng.integers(1, 1 << 63, size=(BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of SAMPLES universal hash functions over a non-empty set of 64-bit hashes."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(high), 512):
        np.minimum(least, ((high[at:at + 512, None] ^ _FLIP) * _MULTIPLY).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of samples."""
    rows = least.astype(np.uint64).reshape(BANDS, BAND_ROWS) + np.uint64(1)
    return mix((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64))


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples: each sample, with its position, flips one of SKETCH_BITS bits."""
    place = mix(least.astype(np.uint64) * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64))
    odd = np.bincount((place % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _set_key(shingles: np.ndarray) -> bytes:
    sums = (shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64), np.uint64(len(shingles)))
    return np.array(sums, dtype=np.uint64).tobytes()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sizes, keys, bands, sketches = [], [], [], []
            for shingles in shingle_sets(part.column(1).to_pylist()):
                least = min_hashes(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                keys.append(_set_key(shingles) if len(shingles) else None)
                bands.append(None if least is None else band_keys(least).view(np.int64))
                sketches.append(None if least is None else odd_sketch(least))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets of the texts that belong to the class they are joined with. Columns: class, its id, its key, and the text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets = list(shingle_sets(part.column(3).to_pylist()))
            own = [len(s) > 0 and _set_key(s) == key for s, key in zip(sets, part.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["class", "rep", "shingles"]).filter(pa.array(own, pa.bool_()))


def sketch_similarity(left: Column, right: Column) -> Column:
    """Similarity that two odd sketches suggest, from the number of bits in which they differ."""
    bits = F.aggregate(F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda s, x: s + x)
    share = F.least(2 * bits / SKETCH_BITS, F.lit(0.999))
    return 1 + F.log(1 - share) * SKETCH_BITS / (4 * SAMPLES)


def linked(shared: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether sets of the given sizes that share so many elements reach the threshold, in whole numbers."""
    return 100 * shared >= MIN_PERCENT * (left + right - shared)


def _confirm_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the threshold. Columns: src, dst, and the two sets."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
            both = np.sort(np.concatenate([a, b]))
            keep.append(bool(linked(np.count_nonzero(both[1:] == both[:-1]), len(a), len(b))))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by products of 0/1 matrices over the shared elements."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    element, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    common = (times > 1)[column]
    owner, column = owner[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((n, n), dtype=np.int64)
    step = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        cells = np.zeros((n, step), dtype=np.float32)
        cells[owner[a:b], column[a:b] - low] = 1
        counts += (cells @ cells.T).astype(np.int64)
    return counts


def _spanning_links(group: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the confirmed links among the classes of one block."""
    reps = group["rep"].to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
    size = np.array([len(s) for s in sets], dtype=np.int64)
    near = linked(_shared_counts(sets), size[:, None], size[None, :])
    edges, left = [], np.ones(len(reps), dtype=bool)
    for first in range(len(reps)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            at = queue.pop()
            found = np.flatnonzero(near[at] & left)
            left[found] = False
            edges += [(reps[at], reps[x]) for x in found]
            queue += found.tolist()
    return pd.DataFrame(edges, columns=["src", "dst"], dtype="int64")


def _links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Confirmed links between classes: all in small bands, a spanning forest in large ones.

    `classes` has class, rep, set_key, n_shingles, sketch and bands. Links name the classes by rep.
    """
    bands = classes.select("class", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = cut_lineage(bands.join(sizes, "band"))

    few = shared.where(F.col("members") <= PAIRWISE_MAX).select("band", "class")
    pairs = (few.select("band", F.col("class").alias("src")).join(few.select("band", F.col("class").alias("dst")), "band")
             .where("src < dst").select("src", "dst").distinct())
    facts = classes.select("class", "n_shingles", "sketch")
    a, b = (facts.select(F.col("class").alias(name), F.struct("n_shingles", "sketch").alias(f"of_{name}"))
            for name in ("src", "dst"))
    low, high = (f("of_src.n_shingles", "of_dst.n_shingles") for f in (F.least, F.greatest))
    likely = cut_lineage(
        pairs.join(a, "src").join(b, "dst").where(100 * low >= MIN_PERCENT * high)
        .where(sketch_similarity(F.col("of_src.sketch"), F.col("of_dst.sketch")) >= SKETCH_FLOOR).select("src", "dst"))

    many = shared.where(F.col("members") > PAIRWISE_MAX)
    wanted = (likely.select(F.col("src").alias("class")).union(likely.select("dst"))
              .union(many.select("class")).distinct())
    wanted = classes.select("class", "rep", "set_key").join(wanted, "class", "left_semi")
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string"))
    sets = cut_lineage(texts.join(wanted, "rep").select("class", "rep", "set_key", "text")
                       .mapInArrow(_full_sets, "class long, rep long, shingles binary"))
    a, b = (sets.select(F.col("class").alias(name), F.col("rep").alias(f"{name}_rep"), F.col("shingles").alias(f"{name}_set"))
            for name in ("src", "dst"))
    confirmed = (likely.join(a, "src").join(b, "dst").select("src_rep", "dst_rep", "src_set", "dst_set")
                 .toDF("src", "dst", "a", "b").mapInArrow(_confirm_pairs, "src long, dst long"))

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class"), blocks).cast("int")
    dealt = (many.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("band", "class", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    forest = (dealt.join(sets, "class").groupBy("band", "i", "j")
              .applyInPandas(_spanning_links, "src long, dst long"))
    return confirmed.union(forest)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents. `docs` needs doc_id and text; other columns are ignored.

    Returns one row for each row of `docs`: doc_id, n_shingles (size of its set), component_id (smallest doc_id that
    links reach from it, itself included) and kept (it is that smallest one). Null, empty and blank texts have no
    shingles and link with nothing. A row without doc_id links with nothing, has no component_id, and is kept. Rows
    that repeat a doc_id count as one document, which links whatever any of its texts links with.
    """
    found = cut_lineage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                        .mapInArrow(_signatures, SIGNATURE_SCHEMA))
    usable = found.where("doc_id is not null and set_key is not null")
    classes = cut_lineage(usable.groupBy("set_key").agg(F.min_by(
        F.struct(F.col("doc_id").alias("rep"), "n_shingles", "bands", "sketch"), "doc_id").alias("c"))
        .select(F.monotonically_increasing_id().alias("class"), "set_key", "c.*"))
    members = cut_lineage(usable.select("doc_id", "set_key").distinct().join(classes.select("set_key", "rep"), "set_key")
                          .select("doc_id", "rep"))
    several = members.groupBy("doc_id").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    same = members.join(several, "doc_id", "left_semi").select("doc_id", "rep")
    near = connected_components(_links(docs, classes).union(same))
    merged = (members.join(near.withColumnRenamed("node", "rep"), "rep", "left")
              .groupBy("doc_id").agg(F.min(F.coalesce("component", "rep")).alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return (found.select("doc_id", "n_shingles").join(merged, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
