"""The model registry: an append-only Parquet table of published model versions.

Each row names a model folder and its project snapshot, relative to a
store root. Publishing writes the model and the snapshot first, into a
folder unique to the attempt, and appends the registry row last; a version
already in the registry is never published again, so a restarted job adds
at most one row.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from timecard.schemas import MODEL_REGISTRY


def read_table_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at `path`, or an empty frame with `schema` when there is none yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, path, MODEL_REGISTRY)


def latest_model(registry: DataFrame) -> DataFrame:
    """The row with the latest date, ties to the greatest version; no row when empty."""
    return registry.dropDuplicates().orderBy(F.col("date").desc(), F.col("version").desc()).limit(1)


def resolve(store_root: str, path: str) -> str:
    """A registry path made absolute against the store root (absolute paths pass)."""
    if "://" in path or path.startswith("/"):
        return path
    return f"{store_root.rstrip('/')}/{path}"


def latest_model_row(registry: DataFrame):
    """The latest registry row on the driver; a clear error when the registry is empty."""
    row = latest_model(registry).first()
    if row is None:
        raise LookupError("the model registry is empty: publish a model before scoring")
    return row


def utc(moment: dt.datetime) -> dt.datetime:
    """The moment with its zone; one without a zone is taken as UTC."""
    return moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment


def published(registry: DataFrame, version: str) -> DataFrame | None:
    """The registry row of a version, if there is one."""
    rows = registry.filter(F.col("version") == version).limit(1)
    return None if rows.isEmpty() else rows


def publish(spark: SparkSession, registry_path: str, store_root: str, version: str,
            write_model, projects: DataFrame, published_at: dt.datetime,
            earlier: DataFrame | None = None) -> DataFrame:
    """Publish one model version and return its registry row.

    `write_model(path)` writes the fitted model to a new folder. `earlier`
    holds registry rows kept elsewhere (for example an older registry) that
    also count for version uniqueness and date order.
    """
    existing = read_registry(spark, registry_path)
    every = existing if earlier is None else existing.unionByName(earlier)
    same = published(every, version)
    if same is not None:
        return same
    last = every.agg(F.unix_micros(F.max("date"))).first()[0]
    if last is not None:
        last = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=last)
    date = utc(published_at)
    if last is not None and last >= date:
        date = last + dt.timedelta(microseconds=1)
    folder = f"models/{version}/{uuid.uuid4().hex[:12]}"
    model_rel, projects_rel = f"{folder}/model", f"{folder}/projects.parquet"
    write_model(resolve(store_root, model_rel))
    projects.select("id", "name").write.mode("errorifexists").parquet(resolve(store_root, projects_rel))
    row = spark.createDataFrame([(version, date, model_rel, projects_rel)], MODEL_REGISTRY)
    row.coalesce(1).write.mode("append").parquet(registry_path)
    return row
