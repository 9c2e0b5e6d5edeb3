"""Position of each row within its group, without gathering a group into one task.

A plain `row_number()` over `Window.partitionBy(group)` sorts each group in a
single task, so one very large group (a shared calendar, a popular project)
becomes one straggler that may not fit in memory. Here rows are instead
range-partitioned on (group, order): a large group is cut into consecutive
slices across many partitions. Each slice is numbered locally, a summary with
one row per partition gives how many rows of a partition's first group lie in
earlier partitions, and that offset is added back. The summary has at most
one row per partition, so broadcasting it has a fixed bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timecard.session import keep_table


def position_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `name`, the zero-based position of each row in its group under `order`.

    `order` is a list of sort expressions (e.g. `F.col("t").desc()`); it must
    break ties within a group for the positions to be deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = [F.col(c).asc_nulls_first() for c in group_cols]
    gkey = F.struct(*[F.col(c) for c in group_cols])

    ranged = df.repartitionByRange(n, *group, *order).withColumn("_part", F.spark_partition_id())
    local_w = Window.partitionBy("_part", *group_cols).orderBy(*order)
    local = keep_table(ranged.withColumn("_local", F.row_number().over(local_w) - 1))

    summary = local.groupBy("_part").agg(
        F.min(gkey).alias("_first"),
        F.max(F.struct(gkey.alias("g"), F.col("_local").alias("l"))).alias("_last"),
    )
    summary = summary.select(
        "_part", "_first", F.col("_last.g").alias("_last_g"), (F.col("_last.l") + 1).alias("_last_n")
    )
    # Partitions that end in the same group are consecutive, so a running sum
    # per last group counts that group's rows up to and including each partition.
    run_w = Window.partitionBy("_last_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("_cum", F.sum("_last_n").over(run_w))
    prev_w = Window.orderBy("_part")
    offsets = summary.select(
        "_part",
        "_first",
        F.when(
            F.lag("_last_g").over(prev_w).eqNullSafe(F.col("_first")), F.lag("_cum").over(prev_w)
        ).otherwise(F.lit(0)).alias("_offset"),
    )
    out = local.join(F.broadcast(offsets), "_part", "left")
    pos = F.col("_local") + F.when(gkey.eqNullSafe(F.col("_first")), F.col("_offset")).otherwise(F.lit(0))
    return out.withColumn(name, pos.cast("int")).drop("_part", "_local", "_first", "_offset")
