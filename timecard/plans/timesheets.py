"""Timesheets in local days: logged time per project, time counted twice, and labels that break an owner's habit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecard.plans.meetings import current_entries, labelled_examples
from timecard.plans.tables import Tables

TIME_ZONE = "Europe/Budapest"


def entry_days(entries: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Split each current entry at the local midnights: owner_id, pid, day, and the seconds (since 1970) it covers there.

    An entry covers `duration` seconds from its start, cut down to whole seconds. Entries without a start or with a
    duration that isn't above 0, such as running ones, are left out.
    """
    def local_day(seconds):
        return F.to_date(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))

    def midnight(day):
        return F.unix_seconds(F.to_utc_timestamp(day.cast("timestamp"), zone))

    timed = entries.where("start_tm is not null and duration > 0").select(
        "owner_id", "pid", F.unix_seconds("start_tm").alias("low"),
        (F.unix_seconds("start_tm") + F.col("duration")).alias("high"))
    days = timed.withColumn("day", F.explode(F.sequence(local_day(F.col("low")), local_day(F.col("high") - 1))))
    return days.select("owner_id", "pid", "day", F.greatest("low", midnight(F.col("day"))).alias("low"),
                       F.least("high", midnight(F.date_add("day", 1))).alias("high"))


def daily_timesheet_frame(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Per owner, local day and project (-1: none): its name, the entries with time on that day, and their seconds."""
    per = entry_days(entries).groupBy("owner_id", "day", F.coalesce("pid", F.lit(-1)).cast("long").alias("pid")).agg(
        F.count("*").alias("entries"), F.sum(F.col("high") - F.col("low")).alias("seconds"))
    names = projects.groupBy(F.col("id").alias("pid")).agg(F.min("name").alias("name"))
    return per.join(names, "pid", "left").select("owner_id", "day", "pid", "name", "entries", "seconds")


def overlapping_time_frame(entries: DataFrame) -> DataFrame:
    """Per owner and local day: logged seconds, seconds that at least one entry covers, and the difference.

    Spans that start in the same second are merged first, so a day has no more rows to order than it has seconds.
    """
    spans = entry_days(entries).groupBy("owner_id", "day", "low").agg(
        F.max("high").alias("high"), F.sum(F.col("high") - F.col("low")).alias("logged"))
    earlier = Window.partitionBy("owner_id", "day").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("low", F.max("high").over(earlier))
    new = spans.withColumn("new", F.greatest(F.col("high") - reached, F.lit(0)))
    return new.groupBy("owner_id", "day").agg(
        F.sum("logged").alias("logged_seconds"), F.sum("new").alias("covered_seconds"),
        (F.sum("logged") - F.sum("new")).alias("overlap_seconds"))


def inconsistent_labels_frame(examples: DataFrame) -> DataFrame:
    """Labelled meetings whose project differs from the one that most of their owner's meetings of that title have."""
    counts = examples.groupBy("owner_id", "summary", "name").agg(F.count("*").alias("n"))
    usual = counts.groupBy("owner_id", "summary").agg(
        F.max_by("name", "n").alias("usual_name"), F.sum("n").alias("group_rows"), F.max("n").alias("usual_rows"))
    usual = usual.where("2 * usual_rows > group_rows and usual_rows < group_rows")
    return examples.join(usual, ["owner_id", "summary"]).where("name <> usual_name").select(
        "owner_id", "event_id", "entry_id", "summary", "name", "usual_name", "group_rows", "usual_rows")


def daily_timesheet(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_timesheet_frame(current_entries(t.time_entries), t.projects)


def overlapping_time(spark: SparkSession, base: str) -> DataFrame:
    return overlapping_time_frame(current_entries(Tables(spark, base).time_entries))


def inconsistent_labels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inconsistent_labels_frame(labelled_examples(t.calendar_events, t.time_entries, t.projects))
