"""Turn matched events into labelled examples and hold out the newest per project.

Per-(owner, project) statistics are computed as aggregates with map-side
partial aggregation and joined back on the group key; a hot group (one
shared calendar, one big project) is then a skewed join key, which the
adaptive planner splits, instead of a window partition sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timecard.operators.joins import bounded_broadcast
from timecard.operators.sequence import position_within
from timecard.schemas import STRING_FEATURES

DEFAULT_RENAMES = {"PMO": "Resourcing"}
GROUP = ["owner_id", "name"]

# Columns that must all be set for a matched row to become an example.
REQUIRED = [*STRING_FEATURES, "attendee_cnt", "start_hour", "start_tm", "end_tm", "duration", "pid"]


def drop_incomplete(matched: DataFrame, required: list[str] = REQUIRED) -> DataFrame:
    """Rows where none of the required columns is null ('' passes)."""
    return matched.dropna(how="any", subset=required)


def project_names(projects: DataFrame) -> DataFrame:
    """Catalogue ids with a usable (non-null) name, as stored."""
    return projects.filter(F.col("name").isNotNull()).select(F.col("id").alias("_pid"), "name")


def attach_project_name(examples: DataFrame, projects: DataFrame) -> DataFrame:
    """Inner lookup of the project name; unknown ids and null names drop out.

    The catalogue is broadcast after a size check.
    """
    names = bounded_broadcast(project_names(projects))
    return examples.join(names, examples["pid"] == names["_pid"], "inner").drop("_pid")


def rename(col: str, mapping: dict[str, str]) -> Column:
    """Exact-match rename; other values pass unchanged."""
    expr = F.col(col)
    out = None
    for old, new in mapping.items():
        out = (F.when(expr == F.lit(old), F.lit(new)) if out is None else out.when(expr == F.lit(old), F.lit(new)))
    return expr if out is None else out.otherwise(expr)


def relabel_projects(examples: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    mapping = DEFAULT_RENAMES if mapping is None else mapping
    return examples.withColumn("name", rename("name", mapping))


def recency_order() -> list[Column]:
    """Newest first, then event_id, duration and entry_id ascending."""
    return [
        F.col("start_tm").desc_nulls_last(),
        F.col("event_id").asc_nulls_last(),
        F.col("duration").asc_nulls_last(),
        F.col("entry_id").asc_nulls_last(),
    ]


def recency_rank(examples: DataFrame, name: str = "event_order") -> DataFrame:
    """Zero-based position within (owner_id, name), newest first."""
    return position_within(examples, GROUP, recency_order(), name=name)


def _newest_key() -> Column:
    # Minimum of this struct is the first row of recency_order().
    return F.struct(
        (-F.unix_micros("start_tm")).alias("t"),
        F.col("event_id").alias("e"),
        F.col("duration").alias("d"),
        F.col("entry_id").alias("i"),
    )


def group_stats(examples: DataFrame) -> DataFrame:
    """Per (owner_id, name): event_count (rows - 1) and the newest row's key."""
    return examples.groupBy(*GROUP).agg(
        (F.count(F.lit(1)) - 1).cast("int").alias("event_count"),
        F.min(_newest_key()).alias("_newest"),
    )


def project_event_count(examples: DataFrame) -> DataFrame:
    """Attach event_count, the group size minus one, to every row."""
    stats = group_stats(examples).drop("_newest")
    return examples.join(stats, GROUP, "inner")


def holdout_latest(examples: DataFrame, min_rows: int = 3) -> DataFrame:
    """split = 'test' for the newest row of groups with at least `min_rows` rows."""
    stats = group_stats(examples)
    joined = examples.join(stats, GROUP, "inner")
    is_test = (F.col("event_count") >= min_rows - 1) & (_newest_key() == F.col("_newest"))
    return joined.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("_newest")


def split_train_test(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train rows, test rows), both without the split column."""
    train = labelled.filter(F.col("split") == "train").drop("split")
    test = labelled.filter(F.col("split") == "test").drop("split")
    return train, test
