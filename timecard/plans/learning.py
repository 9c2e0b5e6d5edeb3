"""Feature tables, classifier fitting and evaluation over the training set."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.learning import classifier as C
from timecard.learning import evaluation as EV
from timecard.learning import feature_tables as FT
from timecard.learning import features as FS
from timecard.learning import svm
from timecard.learning.vectors import without_numbers
from timecard.operators.sequence import position_within
from timecard.plans.meetings import training_set_frame
from timecard.plans.tables import Tables
from timecard.schemas import STRING_FEATURES
from timecard.session import keep_table

KEY = FT.ROW_KEY
# What the text features read.
TEXTS = (*KEY, "text", "split")
FIELDS = (*KEY, *STRING_FEATURES, "split")


def labelled_set(spark: SparkSession, base: str, columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """The training set, or some of its columns, materialised once: every learning step reads it repeatedly."""
    t = Tables(spark, base)
    return keep_table(training_set_frame(t.calendar_events, t.time_entries, t.projects).select(*columns))


def _corpus(ts: DataFrame) -> DataFrame:
    return ts.filter(F.col("split") == "train")


def term_counts(spark: SparkSession, base: str) -> DataFrame:
    return FT.term_counts(labelled_set(spark, base, TEXTS))


def term_idf(spark: SparkSession, base: str) -> DataFrame:
    return FT.term_idf(_corpus(labelled_set(spark, base, TEXTS)))


def tfidf(spark: SparkSession, base: str) -> DataFrame:
    ts = labelled_set(spark, base, TEXTS)
    return FT.tfidf(ts, FT.term_idf(_corpus(ts)))


def category_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return FT.category_dictionary(_corpus(labelled_set(spark, base, FIELDS)))


def one_hot(spark: SparkSession, base: str) -> DataFrame:
    ts = labelled_set(spark, base, FIELDS)
    return FT.one_hot(ts, FT.category_dictionary(_corpus(ts)))


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    ts = labelled_set(spark, base, FIELDS)
    return FS.entries(FS.fit_space(_corpus(ts)), ts, KEY)


def hashed_text_features(spark: SparkSession, base: str, text_width: int = 1 << 18,
                         category_width: int = 1 << 18) -> DataFrame:
    """(key, index, value) hashed feature entries of every training-set row."""
    return FS.hashed_entries(labelled_set(spark, base), KEY, text_width, category_width)


def encode_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct name with its class number (rank in code-point order)."""
    names = labelled_set(spark, base, ("name",)).select("name").distinct().withColumn("_g", F.lit(0))
    return position_within(names, ["_g"], [F.col("name").asc()], name="label").select("name", "label")


def stratified_folds(spark: SparkSession, base: str, folds: int = EV.DEFAULT_FOLDS,
                     seed: int = EV.DEFAULT_SEED) -> DataFrame:
    train = _corpus(labelled_set(spark, base, (*KEY, "name", "split")))
    return EV.stratified_folds(train, folds, seed).select(*KEY, "name", "fold")


def _holdout(spark: SparkSession, base: str, settings: svm.SvmSettings = svm.SvmSettings()) -> DataFrame:
    ts = labelled_set(spark, base)
    labels = C.class_labels(_corpus(ts))
    test = ts.filter(F.col("split") == "test")
    return EV.fit_and_predict(_corpus(ts), test, labels, settings)


def train_linear_svm(spark: SparkSession, base: str) -> DataFrame:
    """Fit on the training rows, predict the held-out rows."""
    return _holdout(spark, base).select(*KEY, "name", "prediction")


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics of the held-out predictions, as one group named 'holdout'."""
    preds = _holdout(spark, base).select(F.lit("holdout").alias("group"), F.col("name").alias("label"), "prediction")
    return EV.classification_metrics(preds)


def majority_baseline(spark: SparkSession, base: str) -> DataFrame:
    return EV.majority_baseline(labelled_set(spark, base, ("name", "split")))


def holdout_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Held-out metrics beside the test row count and the majority baseline accuracy."""
    ts = labelled_set(spark, base)
    labels = C.class_labels(_corpus(ts))
    test = ts.filter(F.col("split") == "test")
    preds = EV.fit_and_predict(_corpus(ts), test, labels).select(
        F.lit("holdout").alias("group"), F.col("name").alias("label"), "prediction")
    metrics = EV.classification_metrics(preds)
    baseline = EV.majority_baseline(ts).select(F.col("accuracy").alias("baseline_accuracy"))
    n_test = test.agg(F.count(F.lit(1)).alias("n_test"))
    # Three one-row frames side by side.
    out = n_test.join(baseline, how="inner", on=F.lit(True)).join(metrics, how="left", on=F.lit(True))
    return out.select("n_test", "baseline_accuracy", *EV.METRICS)


def cross_validate(spark: SparkSession, base: str, folds: int = EV.DEFAULT_FOLDS,
                   seed: int = EV.DEFAULT_SEED) -> DataFrame:
    ts = labelled_set(spark, base)
    train = _corpus(ts)
    return EV.cross_validate(train, C.class_labels(train), folds=folds, seed=seed)


def compare_model_inputs(spark: SparkSession, base: str, texts: tuple[str, ...] = ("text", "summary"),
                         numeric: tuple[bool, ...] = (False, True)) -> DataFrame:
    """Mean cross-validated scores for each text column in the TF-IDF block, with and without numeric columns.

    All choices share the folds; the twelve string columns take part in each.
    """
    train = _corpus(labelled_set(spark, base))
    labels, rows, found = C.class_labels(train), EV.by_fold(train), []
    for text in texts:
        vectors, _ = C.matrix(rows, labels, C.FeatureSettings(text=text, numeric=True))
        for numbers in numeric:
            scores = EV.fold_scores(vectors if numbers else without_numbers(vectors), labels)
            found.append(scores.where("fold = -1").select(
                F.lit(text).alias("text_feature"), F.lit(numbers).alias("numeric"), "n_rows", *EV.METRICS))
    return functools.reduce(DataFrame.unionByName, found)


def compare_classifiers(spark: SparkSession, base: str, kinds: tuple[str, ...] = C.KINDS) -> DataFrame:
    """Mean cross-validated scores of each kind of classifier, on the same features and folds."""
    train = _corpus(labelled_set(spark, base))
    labels = C.class_labels(train)
    vectors, _ = C.matrix(EV.by_fold(train), labels, C.FeatureSettings())
    return functools.reduce(DataFrame.unionByName, [
        EV.fold_scores(vectors, labels, kind=kind).where("fold = -1").select(F.lit(kind).alias("classifier"), "n_rows", *EV.METRICS)
        for kind in kinds])


def tune_model(spark: SparkSession, base: str, trials: int = 200, folds: int = EV.DEFAULT_FOLDS,
               seed: int = EV.DEFAULT_SEED) -> DataFrame:
    """Random search over reg_param and fit_intercept; one row with the best trial."""
    ts = labelled_set(spark, base)
    train = _corpus(ts)
    best, score, ran = EV.tune(train, C.class_labels(train), trials=trials, folds=folds, seed=seed)
    return spark.createDataFrame(
        [(float(best.reg_param), bool(best.fit_intercept), score, ran)],
        "reg_param double, fit_intercept boolean, cv_accuracy double, trials int")


def refit_final(spark: SparkSession, base: str, settings: svm.SvmSettings = svm.SvmSettings()) -> DataFrame:
    """Fit on all training-set rows and predict them."""
    ts = labelled_set(spark, base)
    model = C.fit(ts, C.class_labels(ts), settings)
    return C.predict(model, ts).select(*KEY, "name", "prediction")
