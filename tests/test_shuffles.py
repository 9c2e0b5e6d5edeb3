"""What joins and rankings send over the network."""

from __future__ import annotations

from pyspark.sql import functions as F

from timecard.learning.feature_tables import term_counts
from timecard.learning.vectors import FeatureSettings, sparse_vectors
from timecard.operators.versions import latest_event_versions
from timecard.schemas import CALENDAR_EVENTS, STRING_FEATURES
from timecard.streaming import ingest


def plan(df) -> str:
    conf, name = df.sparkSession.conf, "spark.sql.debug.maxToStringFields"
    usual = conf.get(name)
    conf.set(name, "1000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set(name, usual)


def test_newest_versions_are_ranked_after_the_shuffle(spark, scratch):
    spark.createDataFrame([], CALENDAR_EVENTS).write.parquet(f"{scratch}/events")
    found = plan(latest_event_versions(spark.read.parquet(f"{scratch}/events")))
    assert found.count("Exchange") == 1 and "array_join" in found
    assert "array_join" not in found[found.index("Exchange"):]


def test_known_versions_are_not_broadcast(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "b", None), (2, "a", "x")], "owner_id long, id string, etag string")
    new = ingest._null_safe_anti(rows, rows.where("owner_id = 1"), ingest.VERSION_KEY)
    assert [row.owner_id for row in new.collect()] == [2]
    assert "Broadcast" not in plan(new)


def test_vectors_move_rows_and_not_their_terms(spark):
    rows = spark.range(2).select("id", *(F.lit("blue sky").alias(name) for name in STRING_FEATURES))
    known = F.broadcast(spark.createDataFrame([(0, "blue", 3.0), (0, "sky", 4.0)], "problem int, term string, idf double"))
    found = sparse_vectors(rows.withColumn("problem", F.lit(0)), known, ["id"], FeatureSettings())
    moves = [line for line in plan(found).splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) == 2 and all("REPARTITION_BY_COL" in line for line in moves)
    assert all(sorted(row.val[:2]) == [0.6, 0.8] and len(row.idx) == 2 + len(STRING_FEATURES) for row in found.collect())


def test_terms_are_counted_where_their_text_is(spark):
    texts = spark.createDataFrame([(1, "blue sky blue"), (2, None)], "id long, text string")
    found = term_counts(texts, ["id"])
    assert plan(found).count("Exchange") == 1
    assert sorted(map(tuple, found.collect())) == [(1, "blue", 2), (1, "sky", 1)]
