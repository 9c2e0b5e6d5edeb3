"""Logistic regression and naive Bayes by MLlib, with the same weights table as the linear SVMs.

Both are linear in the features, so scoring, saving and loading need not know which kind a model is. MLlib keeps a model's
coefficients on the driver while it fits, one for each class and feature, so these kinds suit vocabularies that fit there;
`svm` has no such limit.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecard.learning.svm import INTERCEPT, WEIGHTS_SCHEMA
from timecard.operators.sequence import position_within
from timecard.session import cut_lineage

REG_PARAM, MAX_ITER = 1e-4, 100


def _fit_problem(rows: DataFrame, shares: np.ndarray, estimator: LogisticRegression | NaiveBayes) -> DataFrame:
    """index and weights of one problem's model; rows have row, label, idx and val, `shares` each label's part of them."""
    present = np.flatnonzero(shares)  # MLlib wants labels without gaps
    label = F.array_position(F.array(*(F.lit(int(n)) for n in present)), F.col("label")) - 1
    entries = rows.select("row", label.alias("label"), F.explode(F.arrays_zip("idx", "val")).alias("e")).select("row", "label", "e.*")
    places = cut_lineage(position_within(entries.select(F.col("idx").alias("index")).distinct().withColumn("all", F.lit(0)),
                                         ["all"], [F.col("index").asc()]).select("index", "position"))
    width = places.count()

    @F.udf(VectorUDT())
    def sparse(found):
        return SparseVector(width, [(e["position"], e["val"]) for e in found])

    placed = entries.join(places, entries["idx"] == places["index"]).groupBy("row", "label", "position").agg(
        F.sum("val").alias("val"))
    vectors = cut_lineage(placed.groupBy("row", "label").agg(F.sort_array(F.collect_list(F.struct("position", "val"))).alias("e"))
                          .select(F.col("label").cast("double").alias("label"), sparse("e").alias("features")))
    model = estimator.fit(vectors)
    if isinstance(estimator, LogisticRegression):
        matrix, start = model.coefficientMatrix, model.interceptVector.toArray()
    else:
        matrix, start = model.theta, np.log(shares[present])
    columns, starts = np.zeros((width, len(shares)), dtype=np.float32), np.zeros(len(shares), dtype=np.float32)
    columns[:, present], starts[present] = matrix.toArray().T, start
    known = rows.sparkSession.createDataFrame([(n, c.tobytes()) for n, c in enumerate(columns)], "position int, weights binary")
    first = [(INTERCEPT, starts.tobytes())]
    return places.join(known, "position").select("index", "weights").union(
        rows.sparkSession.createDataFrame(first, "index long, weights binary"))


def _fit(matrix: DataFrame, n_classes: int, estimator: LogisticRegression | NaiveBayes) -> DataFrame:
    fitted = matrix.where("fit")
    counts = {(row.problem, row.label): row["count"] for row in fitted.groupBy("problem", "label").count().collect()}
    problems = sorted({problem for problem, _ in counts})
    out = matrix.sparkSession.createDataFrame(
        [(p, -1 - label, INTERCEPT, b"") for p in problems for label in range(n_classes) if (p, label) not in counts], WEIGHTS_SCHEMA)
    for problem in problems:
        own = np.array([counts.get((problem, label), 0) for label in range(n_classes)])
        found = _fit_problem(fitted.where(F.col("problem") == problem), own / own.sum(), estimator)
        out = out.union(found.select(F.lit(problem).alias("problem"), F.lit(0).alias("first_class"), "index", "weights"))
    return out


def fit_logistic_regression(matrix: DataFrame, n_classes: int) -> DataFrame:
    """Multinomial logistic regression with an L2 penalty; arguments and result as in `svm.fit`."""
    return _fit(matrix, n_classes, LogisticRegression(family="multinomial", regParam=REG_PARAM, maxIter=MAX_ITER,
                                                      standardization=False))


def fit_naive_bayes(matrix: DataFrame, n_classes: int) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing; arguments and result as in `svm.fit`."""
    return _fit(matrix, n_classes, NaiveBayes(modelType="multinomial", smoothing=1.0))
