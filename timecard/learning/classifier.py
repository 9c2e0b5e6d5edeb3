"""The project classifier: document frequencies, class names and SVM weights.

Fitting, scoring, saving and loading. Frequencies and weights are DataFrames, which a saved model keeps as Parquet; only
the class names are on the driver.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.learning import mllib_models, svm
from timecard.learning.feature_tables import ROW_KEY
from timecard.learning.vectors import NUMERIC_FEATURES, FeatureSettings, document_frequencies, sparse_vectors
from timecard.schemas import STRING_FEATURES
from timecard.session import cut_lineage, keep_table


KINDS = ("linear_svm", "logistic_regression", "naive_bayes")
# All columns that features can be made of.
FEATURE_COLUMNS = [*STRING_FEATURES, *NUMERIC_FEATURES]
META_SCHEMA = (
    "labels array<string>, "
    "features struct<text: string, numeric: boolean, hashed: boolean, text_width: int, category_width: int>, "
    "solver struct<reg_param: double, fit_intercept: boolean, tol: double, max_epochs: int>")


@dataclass
class ProjectModel:
    labels: list[str]
    weights: DataFrame
    frequencies: DataFrame | None = None
    feature_settings: FeatureSettings = field(default_factory=FeatureSettings)
    svm_settings: svm.SvmSettings = field(default_factory=svm.SvmSettings)


def class_labels(examples: DataFrame, target: str = "name") -> list[str]:
    """Distinct target names in code-point order.

    The class set is bounded by the project catalogue, so it is read on the
    driver; a single class is refused.
    """
    labels = [r[0] for r in examples.select(target).distinct().orderBy(target).collect()]
    if len(labels) < 2:
        raise ValueError(f"training input has {len(labels)} class(es); a classifier needs at least two")
    return labels


def encode(labels: list[str], target: str = "name") -> Column:
    """Class number of each name (its position in `labels`)."""
    pairs = [x for i, name in enumerate(labels) for x in (F.lit(name), F.lit(i))]
    return F.create_map(*pairs)[F.col(target)]


def decode(labels: list[str], label: str = "predicted_label") -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in labels]), F.col(label) + 1)


def matrix(rows: DataFrame, labels: list[str], settings: FeatureSettings, key: list[str] = ROW_KEY,
           target: str = "name") -> tuple[DataFrame, DataFrame | None]:
    """Vectors of `rows` (with problem and fit) as the solver takes them, and the fitted document frequencies.

    Names that are not among `labels` get label -1.
    """
    frequencies = None if settings.hashed else keep_table(document_frequencies(rows, settings))
    found = sparse_vectors(rows, frequencies, key, settings, extra=["fit", target])
    label = F.coalesce(encode(labels, target), F.lit(-1))
    return keep_table(found.select("problem", *key, target, F.xxhash64(*key).alias("row"), label.alias("label"), "fit",
                                   "idx", "val")), frequencies


def fit_weights(vectors: DataFrame, n_classes: int, kind: str, settings: svm.SvmSettings) -> DataFrame:
    """Weights of a model of one of KINDS for each problem; `settings` are those of the SVM."""
    if kind == "linear_svm":
        return svm.fit(vectors, n_classes, settings)
    return {"logistic_regression": mllib_models.fit_logistic_regression,
            "naive_bayes": mllib_models.fit_naive_bayes}[kind](vectors, n_classes)


def fit(train: DataFrame, labels: list[str] | None = None, settings: svm.SvmSettings = svm.SvmSettings(),
        feature_settings: FeatureSettings = FeatureSettings(), key: list[str] = ROW_KEY,
        target: str = "name", kind: str = "linear_svm") -> ProjectModel:
    """Fit features on `train` only, then a classifier of one of KINDS."""
    labels = labels or class_labels(train, target)
    rows = train.withColumns({"problem": F.lit(0), "fit": F.lit(True)})
    vectors, frequencies = matrix(rows, labels, feature_settings, key, target)
    weights = cut_lineage(fit_weights(vectors, len(labels), kind, settings))
    return ProjectModel(labels, weights, frequencies, feature_settings, settings)


def fit_and_predict(rows: DataFrame, labels: list[str], settings: svm.SvmSettings = svm.SvmSettings(),
                    feature_settings: FeatureSettings = FeatureSettings(), key: list[str] = ROW_KEY,
                    target: str = "name", kind: str = "linear_svm") -> DataFrame:
    """Fit each problem on the rows that `fit` marks and predict its others: problem, key, target, prediction and confidence.

    One row of a table can take part in several problems, so all folds or time windows are fitted together.
    """
    vectors, _ = matrix(rows, labels, feature_settings, key, target)
    return fit_and_predict_vectors(vectors, labels, settings, key, target, kind)


def fit_and_predict_vectors(vectors: DataFrame, labels: list[str], settings: svm.SvmSettings = svm.SvmSettings(),
                            key: list[str] = ROW_KEY, target: str = "name", kind: str = "linear_svm") -> DataFrame:
    """`fit_and_predict` for the vectors that `matrix` gives, so that several models can share them."""
    held = vectors.where("not fit")
    found = svm.predict(held, fit_weights(vectors, len(labels), kind, settings), key)
    return held.select("problem", *key, target).join(found, ["problem", *key]).select(
        "problem", *key, target, decode(labels).alias("prediction"), "confidence")


def predict(model: ProjectModel, rows: DataFrame, key: list[str] = ROW_KEY, out: str = "prediction",
            carry: tuple[str, ...] = ()) -> DataFrame:
    """`rows` with the predicted project name in column `out`; `carry` can add predicted_label and confidence."""
    vectors = sparse_vectors(rows.withColumn("problem", F.lit(0)), model.frequencies, key, model.feature_settings)
    named = svm.predict(vectors, model.weights, key).select(*key, decode(model.labels).alias(out), *carry)
    return rows.join(named, key, "inner")


# ---- Persistence ----------------------------------------------------------------

def save(model: ProjectModel, path: str, spark: SparkSession) -> None:
    """Write the model under `path` (which must not exist)."""
    model.weights.write.mode("errorifexists").parquet(f"{path}/weights.parquet")
    if model.frequencies is not None:
        model.frequencies.write.mode("errorifexists").parquet(f"{path}/frequencies.parquet")
    parts = [model.labels, asdict(model.feature_settings), asdict(model.svm_settings)]
    spark.createDataFrame([tuple(parts)], META_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/meta.parquet")


def load(spark: SparkSession, path: str) -> ProjectModel:
    meta = spark.read.parquet(f"{path}/meta.parquet").first()
    settings = FeatureSettings(**meta["features"].asDict())
    frequencies = None if settings.hashed else spark.read.parquet(f"{path}/frequencies.parquet")
    return ProjectModel(list(meta["labels"]), spark.read.parquet(f"{path}/weights.parquet"), frequencies, settings,
                        svm.SvmSettings(**meta["solver"].asDict()))
