"""The solver against known optima, and with its rows in several parts."""

from __future__ import annotations

import numpy as np
import pytest

from timecard.learning import svm

SCHEMA = "problem int, row long, label int, fit boolean, idx array<long>, val array<double>"


def weights_of(found, width: int, classes: int) -> np.ndarray:
    """Weights as a matrix; the last row is the intercept."""
    out = np.zeros((width + 1, classes))
    for row in found.collect():
        values = np.frombuffer(row.weights, np.float32)
        out[row["index"], row.first_class:row.first_class + len(values)] = values
    return out


def objective(data: list[tuple], weights: np.ndarray, reg: float) -> np.ndarray:
    loss = np.zeros(weights.shape[1])
    for _, _, label, _, idx, val in data:
        margin = np.array(val) @ weights[idx] + weights[-1]
        loss += np.maximum(0, 1 - np.where(np.arange(len(loss)) == label, margin, -margin))
    return loss / len(data) + reg / 2 * (weights ** 2).sum(axis=0)


@pytest.mark.parametrize(("reg", "weight"), [(0.5, 1.0), (2.0, 0.5), (4.0, 0.25)])
def test_two_rows_have_a_known_optimum(spark, reg, weight):
    # 1 - w + reg / 2 w^2 is least at 1 / reg, and nothing is lost beyond a weight of 1
    rows = [(0, 1, 0, True, [0], [1.0]), (0, 2, 1, True, [0], [-1.0])]
    settings = svm.SvmSettings(reg_param=reg, fit_intercept=False, tol=1e-4)
    found = weights_of(svm.fit(spark.createDataFrame(rows, SCHEMA), 2, settings), 1, 2)
    assert np.allclose(found[0], [weight, -weight], atol=0.01)


@pytest.fixture(scope="module")
def clouds():
    """Made-up rows of three classes, most of which a line can tell apart."""
    rng, rows = np.random.default_rng(1), []
    for n in range(600):
        label = n % 3
        idx = sorted({label * 10 + int(rng.integers(10)), int(rng.integers(30)), 30 + int(rng.integers(200))})
        rows.append((0, n, label, n % 5 > 0, idx, [1.0] * len(idx)))
    return rows


def test_parts_reach_the_same_optimum(spark, clouds, monkeypatch):
    data, fitted = spark.createDataFrame(clouds, SCHEMA), [row for row in clouds if row[3]]
    settings = svm.SvmSettings(reg_param=0.01, tol=0.05)
    alone = objective(fitted, weights_of(svm.fit(data, 3, settings), 230, 3), 0.01)
    one = svm.held_out_accuracy(data, 3, [settings])
    monkeypatch.setattr(svm, "ROWS_PER_PART", 200)
    dealt = objective(fitted, weights_of(svm.fit(data, 3, settings), 230, 3), 0.01)
    limit = 0.05 * 2 / 3  # what always guessing "no" would lose, times tol
    assert np.all(np.abs(alone - dealt) <= limit) and np.all(dealt < 0.5)
    assert abs(svm.held_out_accuracy(data, 3, [settings])[0] - one[0]) < 0.05


def test_settings_fitted_together_score_as_alone(spark, clouds):
    data = spark.createDataFrame(clouds, SCHEMA).cache()
    settings = [svm.SvmSettings(reg_param=reg, fit_intercept=i) for reg in (0.001, 0.01, 0.3) for i in (True, False)]
    together = svm.held_out_accuracy(data, 3, settings)
    assert np.allclose(together, [svm.held_out_accuracy(data, 3, [s])[0] for s in settings], atol=0.04)
    labels = {row[1]: row[2] for row in clouds}
    found = svm.predict(data.where("not fit"), svm.fit(data, 3, settings[2]), ["row"]).collect()
    assert abs(np.mean([labels[r.row] == r.predicted_label for r in found]) - together[2]) < 0.04


def test_no_rows_are_refused(spark):
    with pytest.raises(ValueError):
        svm.fit(spark.createDataFrame([], SCHEMA), 2)


def test_parts_exchange_only_features_that_they_share(spark, clouds, monkeypatch):
    rounds, cut = [], svm.cut_lineage
    monkeypatch.setattr(svm, "ROWS_PER_PART", 200)
    monkeypatch.setattr(svm, "cut_lineage", lambda df: rounds.append(cut(df)) or rounds[-1])
    # each row also has a feature of its own
    own = [(*row[:4], [*row[4], 1000 + row[1]], [*row[5], 1.0]) for row in clouds]
    svm.fit(spark.createDataFrame(own, SCHEMA), 3, svm.SvmSettings(reg_param=0.1)).collect()
    sent = [{r["index"] for r in out.where(f"kind = {svm.WEIGHT}").collect()} for out in rounds[:-1]]
    assert any(sent) and all(max(found, default=0) < 1000 for found in sent)
    last = {r["index"] for r in rounds[-1].where(f"kind = {svm.WEIGHT}").collect()}
    assert {1000 + row[1] for row in clouds if row[3]} <= last


def test_parts_agree_in_few_rounds_however_rows_are_numbered(spark, clouds, monkeypatch):
    rounds, cut = [], svm.cut_lineage
    monkeypatch.setattr(svm, "ROWS_PER_PART", 200)
    monkeypatch.setattr(svm, "cut_lineage", lambda df: rounds.append(cut(df)) or rounds[-1])
    # the rows' numbers tell their classes, so parts of every third row would have one class each
    svm.fit(spark.createDataFrame(clouds, SCHEMA), 3, svm.SvmSettings(reg_param=0.01)).collect()
    assert len(rounds) <= 10


def test_rows_are_copied_for_few_groups_of_classes():
    assert len(svm._model_groups([svm.SvmSettings()], 33, svm.CLASSES_PER_TASK, svm.MODELS_PER_TASK)) <= 3


def test_a_part_keeps_few_models_at_a_time():
    groups = svm._model_groups([svm.SvmSettings()] * 200, 33, 33, svm.MODELS_PER_PART)
    assert sum(len(group.classes()) for group in groups) == 200 * 33
    assert max(len(group.classes()) for group in groups) <= 100
