"""Connected components of a graph held in a DataFrame, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecard.session import cut_lineage

EDGE_SCHEMA = "src long, dst long"


def _contract_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by a star for each of its components: node and smallest node."""
    for batch in batches:
        root: dict[int, int] = {}

        def find(x: int) -> int:
            while root.setdefault(x, x) != x:
                root[x] = x = root[root[x]]
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
        stars = [(x, find(x)) for x in list(root) if find(x) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array([s[0] for s in stars], pa.int64()), pa.array([s[1] for s in stars], pa.int64())],
            names=["src", "dst"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    return (both.where("dst > src").join(least, "src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(least, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(least.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of `edges` (src, dst longs) that isn't its component's smallest.

    `component` is the smallest node reachable. Loops, repeated edges and edges with a null end are ignored, so an
    empty edge table gives an empty result. Each pass shuffles the edges only; each keeps its result in the shared
    checkpoint folder. The number of passes grows with the logarithm of a component's size.
    """
    clean = edges.where("src <> dst").select(F.col("src").cast("long"), F.col("dst").cast("long"))
    edges = cut_lineage(clean.mapInArrow(_contract_batch, EDGE_SCHEMA).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = state
        edges = cut_lineage(_small_star(_large_star(edges)))
