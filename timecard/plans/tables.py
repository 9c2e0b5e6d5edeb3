"""Lazy access to the landed tables under one base folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from timecard.sources.tables import read_table


class Tables:
    """The landed tables of one data set, each read on first use."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def calendar_events(self) -> DataFrame:
        return self._read("calendar_events")

    @cached_property
    def time_entries(self) -> DataFrame:
        return self._read("time_entries")

    @cached_property
    def projects(self) -> DataFrame:
        return self._read("projects")

    @cached_property
    def runs(self) -> DataFrame:
        return self._read("runs")

    @cached_property
    def model_registry(self) -> DataFrame:
        return self._read("model_registry")

    @cached_property
    def event_responses(self) -> DataFrame:
        return self._read("event_responses")
