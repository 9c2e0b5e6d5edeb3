"""Time-entry projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecard.functions.instants import instant

DEFAULT_PID = -1
DEFAULT_DESCRIPTION = "na"


def normalise_entries(entries: DataFrame, carry: list[str] = ()) -> DataFrame:
    """owner_id, entry_id, start instant, description, duration and pid per entry; columns in `carry` pass through."""
    cols = set(entries.columns)
    return entries.select(
        *carry,
        "owner_id",
        F.col("id").alias("entry_id"),
        instant("start").alias("start_tm"),
        *[c for c in ("description", "duration", "pid") if c in cols],
    )


def default_entry_columns(entries: DataFrame) -> DataFrame:
    """Give input lacking a pid or description column the defaults -1 and 'na'.

    Only absent columns get defaults; null cells stay null, and empty input
    stays empty.
    """
    out = entries
    if "pid" not in out.columns:
        out = out.withColumn("pid", F.lit(DEFAULT_PID).cast("long"))
    if "description" not in out.columns:
        out = out.withColumn("description", F.lit(DEFAULT_DESCRIPTION))
    if "duration" not in out.columns:
        out = out.withColumn("duration", F.lit(None).cast("long"))
    return out.select("owner_id", "entry_id", "start_tm", "description", "duration", "pid")


def cast_project_id(entries: DataFrame) -> DataFrame:
    """entry_id and pid as a 64-bit integer; a value that is not whole becomes null."""
    return entries.select(F.col("id").alias("entry_id"), F.col("pid").try_cast("long").alias("pid"))


def logged(entries: DataFrame) -> DataFrame:
    """Entries that count as logged time: pid or duration set."""
    return entries.filter(F.col("pid").isNotNull() | F.col("duration").isNotNull())


def unknown_project_entries(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Entries whose pid is null ('null_pid') or in no project row ('unknown_pid')."""
    ids = projects.select(F.col("id").alias("_pid"))
    unknown = entries.filter(F.col("pid").isNotNull()).join(ids, F.col("pid") == F.col("_pid"), "left_anti")
    return (
        entries.filter(F.col("pid").isNull())
        .select(F.col("id").alias("entry_id"), "owner_id", "pid", F.lit("null_pid").alias("reason"))
        .unionByName(
            unknown.select(F.col("id").alias("entry_id"), "owner_id", "pid", F.lit("unknown_pid").alias("reason"))
        )
    )
