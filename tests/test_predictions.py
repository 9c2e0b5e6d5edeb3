"""Confidence, explanations and other kinds of classifiers, on made-up numbers and small tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from timecard.learning import classifier as C
from timecard.learning import mllib_models
from timecard.plans import learning


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return learning.labelled_set(spark, small_dir)


def test_naive_bayes_has_the_known_weights(spark):
    rows = [(0, 1, 0, True, [5, 9], [2.0, 1.0]), (0, 2, 2, True, [9], [1.0]), (0, 3, 2, True, [7], [1.0])]
    found = mllib_models.fit_naive_bayes(
        spark.createDataFrame(rows, "problem int, row long, label int, fit boolean, idx array<long>, val array<double>"), 3).collect()
    weights = {r["index"]: np.frombuffer(r.weights, np.float32)[[0, 2]] for r in found if r.first_class == 0}
    assert [r.first_class for r in found if r.first_class < 0] == [-2]  # the second class has no rows
    want = {-1: [1 / 3, 2 / 3], 5: [3 / 6, 1 / 5], 7: [1 / 6, 2 / 5], 9: [2 / 6, 2 / 5]}
    assert weights.keys() == want.keys() and all(np.allclose(np.exp(weights[i]), want[i], atol=1e-5) for i in want)


def test_every_kind_is_saved_and_loaded(spark, labelled, scratch):
    top = labelled.groupBy("name").count().agg(F.max("count")).first()[0] / labelled.count()
    for kind in C.KINDS[1:]:
        model = C.fit(labelled, kind=kind)
        C.save(model, f"{scratch}/{kind}", spark)
        key = ["owner_id", "event_id", "entry_id", "name", "prediction"]
        found = C.predict(C.load(spark, f"{scratch}/{kind}"), labelled).select(key).cache()
        assert found.exceptAll(C.predict(model, labelled).select(key)).isEmpty()
        assert found.where("name = prediction").count() / found.count() > top
