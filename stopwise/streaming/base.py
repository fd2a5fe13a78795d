"""Base classes for streaming jobs: the query lifecycle and two state management strategies.

Jobs with aggregate state use Spark's watermarks and windows. Jobs that process a tracker's pings in order can't:
keyed state would send all of those pings to one task, causing skew when many buses share an id. These jobs pass
each micro-batch to the batch operators, which split skewed groups, and persist state in tables between
batches. A batch reads only the previous batch's state and overwrites only its own output, so retrying
it after a failure is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stopwise.operators.lineage import materialize_with_metrics
from stopwise.rules import DEFAULT_RULES, Rules
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.folders import list_folder, make_folder, touch
from stopwise.sources.schemas import Table
from stopwise.streaming.feed import (
    MAX_LAG_MS,
    deduplicate_finalized_pings,
    timely_pings,
)

_BATCH_MARKER = "_BATCH-"
_MIN_TIMESTAMP_MS = -(2**62)
# Later than any timestamp with a four-digit year.
_MAX_TIMESTAMP_MS = 2**48
# Must be non-empty: Spark can infer a non-empty id filter from a join and drop the sentinel before the watermark.
_END_OF_FEED_ID = "end of feed"

WAITING_PINGS = Table(
    "waiting_pings", "monitor_id string, lon double, lat double, t_ms bigint"
)
END_OF_FEED = Table("end_of_feed", WAITING_PINGS.schema)


class StreamingJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoints in one store."""

    def __init__(self, store: ParquetStore, rules: Rules = DEFAULT_RULES):
        self.store = store
        self.rules = rules

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.store.root}/_checkpoints/{name}"
            )
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def finish(self, stream: DataFrame) -> DataFrame:
        """Drain a stream that will receive no more data, and return the result."""
        self.catch_up(stream)
        return self.result()

    def append(
        self, table: Table, batch_id: int, df: DataFrame, *partition_by: str
    ) -> None:
        """Write a batch's rows to their own ``batch_id`` partition, which a retry overwrites."""
        self.store.replace_partition(table, "batch_id", batch_id, df, partition_by)


class WindowedJob(StreamingJob):
    """A job that aggregates the feed's deduplicated timely pings and writes each window once it closes."""

    table: Table

    @abstractmethod
    def aggregate(self, pings: DataFrame) -> DataFrame:
        """Aggregate pings over ``event_time`` windows into rows of the output table."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sentinel_dir = self.store.path(END_OF_FEED)
        make_folder(self.store.spark, sentinel_dir)
        sentinel = self.store.spark.readStream.schema(END_OF_FEED.schema).parquet(
            sentinel_dir
        )
        pings = deduplicate_finalized_pings(
            timely_pings(stream, self.rules.time_zone).unionByName(sentinel)
        )
        # The file sink's metadata log guarantees exactly-once output.
        writer = (
            self.aggregate(pings)
            .select(*self.table.columns)
            .writeStream.format("parquet")
        )
        return {self.table.name: writer.option("path", self.store.path(self.table))}

    def result(self) -> DataFrame:
        """Return the results of all closed windows."""
        return self.store.read(self.table)

    def finish(self, stream: DataFrame) -> DataFrame:
        """Flush open windows by advancing the watermark with a far-future sentinel, whose own window never closes."""
        self.catch_up(stream)
        sentinel = self.store.spark.sql(
            f"VALUES ('{_END_OF_FEED_ID}', 0D, 0D, {_MAX_TIMESTAMP_MS}L)"
        ).toDF(*END_OF_FEED.columns)
        sentinel.write.parquet(self.store.path(END_OF_FEED), mode="append")
        return super().finish(stream)


class DoubleBufferedTable:
    """A state table that each micro-batch rewrites from the previous version.

    Versions alternate between two directories, so a batch never overwrites the version it is reading and
    old versions don't accumulate. A marker file containing the batch id in its name commits each version.
    """

    def __init__(self, store: ParquetStore, table: Table):
        self.store = store
        self.table = table

    def before(self, batch_id: int) -> DataFrame:
        """Read the state as of the start of the given batch."""
        if batch_id == 0:
            return self.store.empty(self.table)
        if self._batch_in(batch_id - 1) != batch_id - 1:
            raise RuntimeError(
                f"{self.store.path(self.table)} lacks batch {batch_id - 1} of the stream's checkpoint"
            )
        return self.store.read(self._side(batch_id - 1))

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write and commit the state produced by the given batch."""
        self.store.replace(self._side(batch_id), df)
        touch(
            self.store.spark,
            f"{self.store.path(self._side(batch_id))}/{_BATCH_MARKER}{batch_id}",
        )

    def next_batch(self) -> int:
        """Return the id that follows the latest committed batch."""
        return max(self._batch_in(0), self._batch_in(1)) + 1

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.before(self.next_batch())

    def _side(self, batch_id: int) -> Table:
        return Table(f"{self.table.name}/side-{batch_id % 2}", self.table.schema)

    def _batch_in(self, side: int) -> int:
        names = list_folder(self.store.spark, self.store.path(self._side(side)))
        batch_ids = (
            int(name.removeprefix(_BATCH_MARKER))
            for name in names
            if name.startswith(_BATCH_MARKER)
        )
        return max(batch_ids, default=-1)


class DatePartitionedStateTable:
    """A state table in which each micro-batch rewrites only the affected ``service_date`` partitions.

    Each date is double-buffered independently. An index table with one row per date tracks the active ``side``.
    """

    def __init__(self, store: ParquetStore, table: Table):
        self.store = store
        self._table = Table(table.name, f"{table.schema}, side int")
        self._index = DoubleBufferedTable(
            store, Table(f"{table.name}_index", "service_date string, side int")
        )

    def before(self, batch_id: int, dates: Collection[str] | None = None) -> DataFrame:
        """Read the state as of the start of the given batch, optionally limited to ``dates``."""
        side_by_date = self._sides(batch_id)
        partitions = [
            f"{date}/side={side}"
            for date, side in side_by_date.items()
            if dates is None or date in dates
        ]
        return self.store.read_partitions(self._table, "service_date", partitions).drop(
            "side"
        )

    def write(self, batch_id: int, dates: Collection[str], df: DataFrame) -> None:
        """Write and commit a batch's state for the given dates. ``df`` must contain all rows for those dates."""
        side_by_date = self._sides(batch_id)
        side_by_date |= {date: 1 - side_by_date.get(date, 1) for date in dates}
        is_second_side = (
            col("service_date")
            .cast("string")
            .isin([date for date in dates if side_by_date[date]])
        )
        self.store.replace_dates(
            self._table, df.withColumn("side", is_second_side.cast("int")), "side"
        )
        arrays = [
            pa.array(side_by_date.keys(), pa.string()),
            pa.array(side_by_date.values(), pa.int32()),
        ]
        index = pa.table(arrays, self._index.table.columns)
        self._index.write(batch_id, self.store.spark.createDataFrame(index).coalesce(1))

    def latest(self) -> DataFrame:
        """Read the latest committed version of every date."""
        return self.before(self._index.next_batch())

    def _sides(self, batch_id: int) -> dict[str, int]:
        return dict(self._index.before(batch_id).collect())


@dataclass(frozen=True)
class FinalizedBatch:
    """Pings from a time range that can receive no more data. All duplicates of a ping are in the same batch.

    Attributes:
        horizon_ms: The watermark: all earlier pings have arrived. In the last batch, the latest ping's timestamp.
        is_last: Whether the stream has ended, in which case the batch contains all remaining buffered pings.
    """

    batch_id: int
    pings: DataFrame
    horizon_ms: int
    is_last: bool


class OrderedPingJob(StreamingJob):
    """A job that processes the feed's timely pings in complete batches, ordered by event time.

    A timely ping never trails the latest one seen by more than the allowed lag. Pings are buffered in a table
    until that watermark passes them and are then emitted together. They are not shuffled, so batches still
    contain duplicates: jobs deduplicate them map-side when aggregating the pings.
    """

    def __init__(self, store: ParquetStore, rules: Rules = DEFAULT_RULES):
        super().__init__(store, rules)
        self._waiting = DoubleBufferedTable(store, WAITING_PINGS)

    @abstractmethod
    def process(self, batch: FinalizedBatch) -> None:
        """Update the job's tables from a finalized batch."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "pings": timely_pings(
                stream, self.rules.time_zone
            ).writeStream.foreachBatch(self._settle)
        }

    def finish(self, stream: DataFrame) -> DataFrame:
        self.catch_up(stream)
        batch_id = self._waiting.next_batch()
        pings, latest_ms = materialize_with_metrics(
            self._waiting.before(batch_id), "max(t_ms)"
        )
        self.process(
            FinalizedBatch(
                batch_id,
                pings,
                _MIN_TIMESTAMP_MS if latest_ms is None else latest_ms,
                True,
            )
        )
        return self.result()

    def _settle(self, new_pings: DataFrame, batch_id: int) -> None:
        pings = self._waiting.before(batch_id).unionByName(new_pings)
        pings, latest_ms = materialize_with_metrics(pings, "max(t_ms)")
        watermark_ms = (
            _MIN_TIMESTAMP_MS if latest_ms is None else latest_ms - MAX_LAG_MS
        )
        self.process(
            FinalizedBatch(
                batch_id, pings.where(f"t_ms < {watermark_ms}"), watermark_ms, False
            )
        )
        self._waiting.write(batch_id, pings.where(f"t_ms >= {watermark_ms}").distinct())
