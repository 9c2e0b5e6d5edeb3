"""Read the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard import schemas
from timecard.functions.instants import instant


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table and project it onto its declared schema.

    Columns are selected by name and cast to the declared type, so files
    written with a wider or reordered layout still load; the scan keeps
    Parquet column pruning and filter pushdown.
    """
    schema = schemas.TABLES[name]
    raw = spark.read.parquet(table_path(base, name))
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def scan_entries(entries: DataFrame) -> DataFrame:
    """Landed time entries row for row, with typed start, stop and change instants."""
    return entries.select(
        "id", "owner_id", "pid", "start", "stop", "duration", "description",
        instant("start").alias("start_tm"),
        instant("stop").alias("stop_tm"),
        instant("at").alias("at_tm"),
    )


def scan_projects(projects: DataFrame) -> DataFrame:
    """The project catalogue reduced to id and name, names exactly as stored."""
    return projects.select("id", "name")
