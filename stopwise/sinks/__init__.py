"""Sinks for result tables. Writes are idempotent: repeating one never creates duplicates."""

from typing import Protocol

from pyspark.sql import DataFrame

from stopwise.sources.schemas import Table


class DaySink(Protocol):
    """A sink that writes result tables one day at a time."""

    def store_day(self, table: Table, file_day: str, df: DataFrame) -> None:
        """Write one day's rows. ``df`` does not include the ``file_day`` column."""

    def read(self, table: Table) -> DataFrame:
        """Read the whole table."""


class DayStore(DaySink, Protocol):
    """A sink that stores each row's ``file_day``, so that writing a day again overwrites it."""

    def read_day(self, table: Table, file_day: str) -> DataFrame:
        """Read one day's rows without scanning other days."""
