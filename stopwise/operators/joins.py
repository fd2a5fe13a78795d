"""Join large, potentially skewed tables to lookup tables with few rows per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod

from stopwise.operators.lineage import materialize_with_metrics

MAX_BROADCAST_BYTES = "spark.stopwise.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

_SIZE_BYTES_SQL = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
_SALT_COLUMN = "_salt"
_NUM_SALT_BUCKETS = 32


def max_broadcast_bytes(df: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes."""
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized table and its measured size, which determines whether it can be broadcast."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Materialize the DataFrame and measure its JSON-serialized size in the same job."""
        return cls(*materialize_with_metrics(df, _SIZE_BYTES_SQL))

    @classmethod
    def observing(cls, df: DataFrame, agg_expr: str) -> tuple[LookupTable, Any]:
        """Build a lookup table as in ``of`` and return it with the value of an additional aggregate."""
        materialized_df, size_bytes, metric_value = materialize_with_metrics(
            df, _SIZE_BYTES_SQL, agg_expr
        )
        return cls(materialized_df, size_bytes), metric_value

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.size_bytes <= max_broadcast_bytes(self.rows)

    def reshaped(self, transform: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Apply ``transform`` and reuse the measured size, so the result must not be much larger."""
        return LookupTable(transform(self.rows), self.size_bytes)


def lookup_join(
    facts_df: DataFrame,
    lookup: DataFrame | LookupTable,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a lookup table, measuring the lookup first if its size is unknown.

    A small lookup is broadcast to avoid shuffling the facts. With a large one, both sides are shuffled
    and adaptive query execution (AQE) splits skewed partitions. This relies on the lookup being
    materialized: AQE never splits a join that reads directly from an aggregation. Streaming queries
    have no AQE, so their join keys are salted instead.
    """
    if not isinstance(lookup, LookupTable):
        lookup = LookupTable.of(lookup)
    if lookup.is_small:
        return facts_df.join(broadcast(lookup.rows), list(on), how)
    if facts_df.isStreaming:
        salted_df = facts_df.withColumn(
            _SALT_COLUMN, pmod(F.hash(*facts_df.columns), _NUM_SALT_BUCKETS)
        )
        replicated_df = lookup.rows.withColumn(
            _SALT_COLUMN, explode(lit(list(range(_NUM_SALT_BUCKETS))))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*on, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)
    return facts_df.join(lookup.rows.hint("merge"), list(on), how)


def union(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
