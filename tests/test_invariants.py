"""Laws the queries must keep: distributed ranking, fold balance, idempotent writes and ingest."""

from __future__ import annotations

import json

from pyspark.sql import Window
from pyspark.sql import functions as F
from timecard.operators.sequence import position_within
from timecard.plans import jobs, meetings
from timecard.plans.tables import Tables
from timecard.streaming.ingest import EventTable, ingest


def test_position_within_matches_window_on_a_hot_group(spark):
    # One group holds most rows, so it spans many range partitions; ties are broken by `k`.
    rows = [("hot", i % 97, i) for i in range(5000)] + [(f"g{i % 7}", i % 5, i) for i in range(300)] + [(None, 1, -1)]
    df = spark.createDataFrame(rows, "g string, v int, k int")
    got = position_within(df, ["g"], [F.col("v").desc(), F.col("k").asc()], num_partitions=13)
    want = df.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k").asc())) - 1)
    diff = got.select("g", "v", "k", "position").exceptAll(want.select("g", "v", "k", "position"))
    assert got.count() == df.count()
    assert diff.count() == 0


def test_position_within_empty_and_tiny(spark):
    df = spark.createDataFrame([("a", 1)], "g string, v int")
    assert [r.position for r in position_within(df, ["g"], [F.col("v").asc()], num_partitions=4).collect()] == [0]
    assert position_within(df.limit(0), ["g"], [F.col("v").asc()], num_partitions=4).count() == 0


def test_train_and_test_partition_the_training_set(spark, mid_dir):
    ts = meetings.training_set(spark, mid_dir)
    train, test = meetings.split_train_test(spark, mid_dir)
    assert train.count() + test.count() == ts.count()
    per_group = test.groupBy("owner_id", "name").count().filter("count > 1").count()
    assert per_group == 0


def test_pending_count_sums_to_pending(spark, mid_dir):
    total = meetings.pending_count(spark, mid_dir).agg(F.sum("pending")).first()[0]
    assert total == meetings.pending_events(spark, mid_dir).count()


def test_ingest_is_idempotent_and_matches_landed_versions(spark, mid_dir, scratch):
    t = Tables(spark, mid_dir)
    table = EventTable(spark, scratch)
    first = ingest(t.event_responses, table).count()
    again = ingest(t.event_responses, table).count()
    assert first == again
    got = table.events()
    assert got.select("owner_id", "id", "etag").distinct().count() == first
    known = t.calendar_events.select("owner_id", "id", "etag").distinct()
    assert got.select("owner_id", "id", "etag").exceptAll(known).count() == 0


def test_scanned_items_round_trip(spark, mid_dir):
    t = Tables(spark, mid_dir)
    scanned = {(r.response_id, r.item_index): json.loads(r.item) for r in jobs.scan_events(spark, mid_dir).collect()}
    want = {}
    for r in t.event_responses.collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        for i, item in enumerate((body or {}).get("items") or []):
            want[(r.response_id, i)] = item
    assert scanned == want
