"""Small known answers for the column functions, metrics and feature weights."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from timecard.functions.instants import instant, iso_with_offset, wall_clock_hour
from timecard.functions.text import terms
from timecard.learning import feature_tables as FT


def test_instants_and_wall_clock(spark):
    cases = [
        ("2024-10-03T09:30:00+02:00", dt.datetime(2024, 10, 3, 7, 30), 9, "2024-10-03T09:30:00+02:00"),
        ("2024-10-03T09:30:00Z", dt.datetime(2024, 10, 3, 9, 30), 9, "2024-10-03T09:30:00+00:00"),
        ("2024-10-03T23:30:00.250-05:00", dt.datetime(2024, 10, 4, 4, 30, 0, 250000), 23,
         "2024-10-03T23:30:00-05:00"),
        ("2024-02-30T10:00:00+01:00", None, None, None),
        ("2024-10-03T09:30:00", None, None, None),
        ("TBD", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string").withColumn("t", instant("s"))
    got = df.select("t", wall_clock_hour("s", "t").alias("h"), iso_with_offset("s", "t").alias("iso")).collect()
    for row, case in zip(got, cases):
        assert (row.t, row.h, row.iso) == case[1:], case[0]


def test_terms_unicode(spark):
    df = spark.createDataFrame([("Árvíz a 1:1",), ("Team SYNC_x sync",), (None,)], "t string")
    got = [r[0] for r in df.select(terms("t")).collect()]
    assert got == [["árvíz"], ["team", "sync_x", "sync"], []]


def test_tfidf_small_corpus(spark):
    rows = [(1, "a", 1, "Team sync sync"), (1, "b", 2, "Team retro"), (1, "c", 3, "Árvíz a 1:1")]
    df = spark.createDataFrame(rows, "owner_id long, event_id string, entry_id long, text string")
    vocab = FT.term_idf(df)
    w = {(r.event_id, r.term): round(r.weight, 6) for r in FT.tfidf(df, vocab).collect()}
    assert w == {("a", "sync"): 0.934702, ("a", "team"): 0.355432, ("b", "retro"): 0.795961,
                 ("b", "team"): 0.605349, ("c", "árvíz"): 1.0}
    idf = {r.term: (round(r.idf, 6), r.position) for r in vocab.collect()}
    assert idf == {"retro": (1.693147, 0), "sync": (1.693147, 1), "team": (1.287682, 2), "árvíz": (1.693147, 3)}


def test_tfidf_ignores_unseen_terms(spark):
    rows = [(1, "a", 1, "Team sync sync"), (1, "b", 2, "Team retro"), (1, "c", 3, "brand new")]
    df = spark.createDataFrame(rows, "owner_id long, event_id string, entry_id long, text string")
    vocab = FT.term_idf(df.filter(F.col("event_id") != "c"))
    got = FT.tfidf(df, vocab).filter(F.col("event_id") == "c").count()
    assert got == 0


def test_tfidf_single_term_row(spark):
    rows = [(1, "a", 1, "Árvíz"), (1, "b", 2, "other words")]
    df = spark.createDataFrame(rows, "owner_id long, event_id string, entry_id long, text string")
    w = {(r.event_id, r.term): round(r.weight, 6) for r in FT.tfidf(df, FT.term_idf(df)).collect()}
    assert w[("a", "árvíz")] == 1.0


def test_one_hot_unseen_gives_no_indicator(spark):
    train = spark.createDataFrame([(1, "a", 1, "x"), (1, "b", 2, "y")], "owner_id long, event_id string, entry_id long, f string")
    d = FT.category_dictionary(train, features=["f"])
    rows = spark.createDataFrame([(1, "a", 1, "x"), (1, "b", 2, "y"), (1, "c", 3, "new")],
                                 "owner_id long, event_id string, entry_id long, f string")
    got = {r.event_id: r.position for r in FT.one_hot(rows, d, features=["f"]).collect()}
    assert got == {"a": 0, "b": 1, "c": None}


@pytest.mark.parametrize("mapping,name,want", [({"PMO": "Resourcing"}, "PMO", "Resourcing"),
                                               ({"PMO": "Resourcing"}, "pmo", "pmo"),
                                               ({"PMO": "Resourcing"}, " PMO", " PMO"),
                                               ({}, "PMO", "PMO")])
def test_relabel_exact(spark, mapping, name, want):
    from timecard.operators.labelling import relabel_projects

    df = spark.createDataFrame([(name,)], "name string")
    assert relabel_projects(df, mapping).first().name == want
