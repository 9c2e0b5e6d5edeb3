"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction, where few vectors lie. Vectors close to a split go
to both sides (spill), so near pairs seldom part, and several independent trees make it rarer still. A group so dense
that every split would send most of it to both sides stays whole. All vectors that share a leaf are compared exactly, in
double precision; links are those at or above the threshold.

Vectors of different lengths never link, so each length has trees of its own, or a single leaf if it is rare. The trees
are fitted on the driver from a sample of about `SAMPLE_ROWS` vectors, taken by the hash of their ids. Every vector is then
sent down every tree by Spark.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecard.llm.components import connected_components
from timecard.session import cut_lineage

MIN_COSINE = 0.95
TREES = 10
# Rows that a leaf should hold; smaller parts of the sample are split for more rows, down to twice LEAST_SAMPLE.
LEAF_ROWS = 400
SAMPLE_ROWS = 20_000
LEAST_SAMPLE = 16
# Half-width of the zone around a split that goes to both sides: half the distance of unit vectors at the threshold. Their
# projections differ by that distance in the root mean square, however close together the other vectors lie.
SPILL = math.sqrt(2 * (1 - MIN_COSINE)) / 2
# Directions tried for each split, and the shares of the sample below the thresholds tried along each.
DIRECTIONS = 8
SHARES = np.linspace(0.25, 0.75, 9)
# A node isn't split if one side would keep more than this share of it.
MOST_KEPT = 0.8
BLOCK = 1024
# Leaf numbers of one tree lie in a range of this size.
TREE_RANGE = 1 << 32

LEAF_SCHEMA = "leaf long, rep long, weight long, leaves array<long>, vector binary"

# direction, threshold, child below, child above; a leaf is its number
Tree = tuple | int


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to length one; the largest component is divided out first, so that squares neither vanish nor overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def grow_tree(sample: np.ndarray, fewest: float, rng: np.random.Generator, number: int = 1) -> Tree:
    """Split a sample of unit vectors until parts have under `fewest` rows or can't be split without sharing most of them.

    Of the splits tried, the one that leaves the fewest pairs to compare is taken, so dense groups are rarely cut.
    """
    size = len(sample)
    if size < fewest or number >= TREE_RANGE // 2:
        return number
    directions = rng.standard_normal((DIRECTIONS, sample.shape[1]))
    along = np.sort(directions @ sample.T, axis=1)
    middles = along[:, (SHARES * (size - 1)).astype(int)]
    below = np.array([np.searchsorted(a, m + SPILL) for a, m in zip(along, middles)])
    above = size - np.array([np.searchsorted(a, m - SPILL) for a, m in zip(along, middles)])
    best = np.unravel_index(np.argmin(below ** 2 + above ** 2), below.shape)
    if max(below[best], above[best]) > MOST_KEPT * size:
        return number
    direction, middle = directions[best[0]], float(middles[best])
    along = sample @ direction
    return (direction, middle, grow_tree(sample[along < middle + SPILL], fewest, rng, 2 * number),
            grow_tree(sample[along >= middle - SPILL], fewest, rng, 2 * number + 1))


def grow_trees(sample: np.ndarray, total: int) -> list[Tree]:
    """Independent trees for `total` vectors, of which `sample` holds some."""
    rng = np.random.default_rng(11)
    fewest = max(2 * LEAST_SAMPLE, LEAF_ROWS * len(sample) / max(1, total))
    return [grow_tree(sample, fewest, rng) for _ in range(TREES)]


def leaves_of(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and leaf numbers of all (vector, leaf) memberships in one tree."""
    found, todo = [], [(tree, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, int):
            found.append((rows, np.full(len(rows), node, dtype=np.int64)))
            continue
        direction, middle, below, above = node
        along = vectors[rows] @ direction
        todo += [(below, rows[along < middle + SPILL]), (above, rows[along >= middle - SPILL])]
    return np.concatenate([r for r, _ in found]), np.concatenate([n for _, n in found])


def _as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles; null where a vector can't be compared."""
    for batch in batches:
        out = []
        for value in batch.column(1):
            row = None
            if value.is_valid and len(value.values) and not value.values.null_count:
                row = value.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
                row = row.tobytes() if np.isfinite(row).all() and row.any() else None
            out.append(row)
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(out, pa.binary())],
                                         names=["vec_id", "vector"])


def _matrix(vectors: list[bytes]) -> np.ndarray:
    """Unit vectors of one length as a matrix."""
    return _unit_rows(np.stack([np.frombuffer(value, dtype=np.float64) for value in vectors]))


def _router(forests: dict[int, tuple[int, list[Tree]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deals vectors to the leaves of the trees for their length; `forests` has a number and trees by length in bytes."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("vector").to_pylist()
            size, found = np.array(list(map(len, given)), dtype=np.int64), []
            for length in np.unique(size).tolist():
                own, (number, trees) = np.flatnonzero(size == length), forests[length]
                vectors = _matrix([given[n] for n in own])
                for tree_number, tree in enumerate(trees, number * TREES):
                    rows, leaves = leaves_of(tree, vectors)
                    found.append((own[rows], leaves + tree_number * TREE_RANGE))
            if not found:
                continue
            rows, leaves = map(np.concatenate, zip(*found))
            order = np.lexsort([leaves, rows])
            rows, leaves = rows[order], leaves[order]
            starts = np.searchsorted(rows, np.arange(len(given) + 1))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(leaves))
            part = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaves), part.column("rep"), part.column("weight"), lists.take(pa.array(rows)),
                 part.column("vector")], names=["leaf", "rep", "weight", "leaves", "vector"])
    return route


def _forests(classes: DataFrame) -> dict[int, tuple[int, list[Tree]]]:
    """Trees for each length that vectors have; a length that one leaf can hold has a single leaf."""
    counts = dict(classes.groupBy(F.octet_length("vector")).count().collect())
    order = Window.partitionBy("size").orderBy(F.xxhash64("rep"), "rep")
    sample = classes.select("rep", "vector", F.octet_length("vector").alias("size")).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_ROWS)
    # longer lists of lengths share the sample, so that its size stays bounded
    share = F.lit(SAMPLE_ROWS / max(1, sum(counts.values())))
    large = [size for size, count in counts.items() if count > LEAF_ROWS]
    totals = F.create_map(*(F.lit(x) for size in large for x in (size, counts[size]))) if large else None
    points = {} if totals is None else sample.where(F.col("size").isin(large)).where(
        F.col("place") <= F.greatest(share * totals[F.col("size")], F.lit(LEAF_ROWS))).select("size", "vector").toPandas()
    grown = {size: grow_trees(_matrix(own.tolist()), counts[size]) for size, own in
             (points.groupby("size")["vector"] if large else [])}
    return {size: (number, grown.get(size, [1])) for number, size in enumerate(sorted(counts))}


def _compare_block(group: pd.DataFrame) -> pd.DataFrame:
    """Links within one leaf (or between two blocks of a large one): counts for each vector, and a spanning forest.

    A pair that shares several leaves is counted in the first of them only.
    """
    leaf, crossing = int(group["leaf"].iloc[0]), group["i"].iloc[0] != group["j"].iloc[0]
    reps, weight, own = (group[c].to_numpy() for c in ("rep", "weight", "own"))
    size = group["vector"].str.len().to_numpy()
    near = np.zeros((len(group), len(group)), dtype=bool)
    for length in np.unique(size):
        at = np.flatnonzero(size == length)
        unit = _unit_rows(np.stack([np.frombuffer(v, dtype=np.float64) for v in group["vector"].iloc[at]]))
        near[np.ix_(at, at)] = unit @ unit.T >= MIN_COSINE
    np.fill_diagonal(near, False)
    if crossing:
        near &= own[:, None] != own[None, :]
    earlier = np.concatenate(group["leaves"].to_numpy())
    rows = np.repeat(np.arange(len(group)), group["leaves"].str.len())[earlier < leaf]
    _, column = np.unique(earlier[earlier < leaf], return_inverse=True)
    for low in range(0, int(column.max()) + 1 if len(column) else 0, 1024):
        here = (column >= low) & (column < low + 1024)
        member = np.zeros((len(group), 1024), dtype=np.float32)
        member[rows[here], column[here] - low] = 1
        near &= member @ member.T == 0
    links = near @ weight
    counted = np.flatnonzero(links)
    out = [(reps[x], None, links[x]) for x in counted]
    left = np.ones(len(reps), dtype=bool)
    for first in counted:
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            at = queue.pop()
            found = np.flatnonzero(near[at] & left)
            left[found] = False
            out += [(reps[at], reps[x], 0) for x in found]
            queue += found.tolist()
    return pd.DataFrame(out, columns=["src", "dst", "links"]).astype({"src": "int64", "dst": "Int64", "links": "int64"})


def _links(classes: DataFrame) -> DataFrame:
    """Partial link counts (dst null) and spanning links between distinct vectors (rep, weight, vector)."""
    dealt = classes.select("rep", "weight", "vector").mapInArrow(_router(_forests(classes)), LEAF_SCHEMA)
    # as many rows as the trees have leaves, which the sample bounds
    blocks = (dealt.groupBy("leaf").count().where("count > 1")
              .select("leaf", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    spread = (dealt.join(F.broadcast(blocks), "leaf").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
              .drop("other", "blocks"))
    return cut_lineage(spread.groupBy("leaf", "i", "j").applyInPandas(_compare_block, "src long, dst long, links long"))


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors whose cosine is at least MIN_COSINE. `vectors` needs vec_id and embedding; the rest is ignored.

    Returns one row for each row of `vectors`: vec_id, n_links (other vectors linked with it directly, equal ones
    included), component_id (smallest vec_id that links reach, itself included) and kept (it is that smallest one).
    Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing, and vectors of
    different lengths don't link. A row without vec_id links with nothing, has no component_id, and is kept.
    """
    rows = cut_lineage(vectors.select(F.col("vec_id").cast("long"), "embedding")
                       .mapInArrow(_as_bytes, "vec_id long, vector binary"))
    usable = rows.where("vec_id is not null and vector is not null")
    classes = cut_lineage(usable.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight")))
    found = _links(classes)
    near = connected_components(found.where("dst is not null").select("src", "dst"))
    counts = found.groupBy(F.col("src").alias("rep")).agg(F.sum("links").alias("links"))
    known = (classes.join(counts, "rep", "left").join(near.withColumnRenamed("node", "rep"), "rep", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    merged = rows.withColumn("vector", F.expr("if(vec_id is null, null, vector)")).join(known, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return merged.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"),
                         F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups over the whole embeddings table."""
    return near_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
