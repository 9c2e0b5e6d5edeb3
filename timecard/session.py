"""Session settings the jobs rely on, and a shared-folder helper for lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: instants are read and written in UTC; the
# adaptive planner may coalesce partitions, split skewed join partitions and
# switch a join to broadcast once runtime sizes are known; results that come
# back to Python travel as Arrow batches.
SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "timecard", extra: dict | None = None) -> SparkSession:
    """Return a session with the settings above; `extra` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONFIG, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_session_config(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in SESSION_CONFIG.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Taken from the context, else from `spark.checkpoint.dir`. Only a local
    (single-machine) session with neither set gets a fresh folder of its
    own; on a cluster an unset folder is an error, since executors must all
    reach it.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        else:
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
            )
        path = sc.getCheckpointDir()
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and return it without its lineage.

    Used where a result is read twice and both reads must see the same rows,
    or where a job appends to a table it also reads.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_table(df: DataFrame) -> DataFrame:
    """Materialise `df` like `cut_lineage`, but as compressed Parquet.

    That takes less disk, later steps read only the columns they need, and the planner knows the size. For results that
    are read several times; nothing removes the files before the checkpoint folder is cleared.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
