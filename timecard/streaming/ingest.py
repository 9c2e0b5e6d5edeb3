"""Merge landed poll responses into the job's own event table, in batch or as a stream.

Each (owner_id, id, etag) version is kept once, with its earliest landed_at;
unparseable bodies go to a quarantine table. Merging is an anti-join against
what the table already holds followed by an append, so replaying a batch
(after a restart, or a redelivered body) adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timecard.schemas import CALENDAR_EVENT_COLUMNS, CALENDAR_EVENTS, EVENT_RESPONSES
from timecard.session import cut_lineage
from timecard.sources.registry import read_table_or_empty
from timecard.sources.responses import event_rows, quarantine
from timecard.sources.sinks import writer_lock

VERSION_KEY = ["owner_id", "id", "etag"]
QUARANTINE = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("reason", T.StringType())])


class EventTable:
    """The job's event table and quarantine table under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.events_path = f"{self.root}/events"
        self.quarantine_path = f"{self.root}/quarantine"

    def events(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.events_path, CALENDAR_EVENTS)

    def quarantined(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.quarantine_path, QUARANTINE)


def earliest_versions(rows: DataFrame) -> DataFrame:
    """One row per (owner_id, id, etag): the earliest landed, ties by response and position."""
    w = Window.partitionBy(*VERSION_KEY).orderBy(
        F.col("landed_at").asc_nulls_last(), F.col("response_id").asc(), F.col("item_index").asc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _null_safe_anti(new: DataFrame, old: DataFrame, cols: list[str]) -> DataFrame:
    # a broadcast would pass the table's keys through the driver once for each batch
    o = old.select(*[F.col(c).alias(f"_o_{c}") for c in cols]).hint("merge")
    cond = None
    for c in cols:
        term = new[c].eqNullSafe(o[f"_o_{c}"])
        cond = term if cond is None else cond & term
    return new.join(o, cond, "left_anti")


def merge_responses(responses: DataFrame, table: EventTable) -> int:
    """Merge one batch of responses into the table; returns the number of new event rows."""
    spark = table.spark
    fresh, bad = earliest_versions(event_rows(responses)), quarantine(responses)
    # what is new is decided under the lock, so that two writers can't both add a row
    with writer_lock(spark, f"{table.root}/_writer.lock"):
        new_rows = cut_lineage(_null_safe_anti(fresh, table.events(), VERSION_KEY).select(*CALENDAR_EVENT_COLUMNS))
        new_bad = cut_lineage(bad.join(table.quarantined().select("response_id").hint("merge"), "response_id", "left_anti"))
        new_rows.write.mode("append").parquet(table.events_path)
        new_bad.write.mode("append").parquet(table.quarantine_path)
    return new_rows.count()


def ingest(responses: DataFrame, table: EventTable) -> DataFrame:
    """Batch ingest of all given responses; returns the table content afterwards."""
    merge_responses(responses, table)
    return table.events()


def ingest_stream(spark: SparkSession, landing: str, table: EventTable, checkpoint: str,
                  files_per_batch: int = 1, available_now: bool = True):
    """Start the streaming ingest over Parquet files landing in `landing`.

    Progress is kept in `checkpoint`, so a stopped query restarted with the
    same checkpoint resumes where it left off; each micro-batch is merged
    with `merge_responses`, which is idempotent. Returns the started query.
    """
    stream = (
        spark.readStream.schema(EVENT_RESPONSES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )

    def per_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_responses(batch, table)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
