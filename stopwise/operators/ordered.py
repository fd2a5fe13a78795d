"""Skew-tolerant window functions over ordered groups of any size.

A window sends each group to one task. That fails for a tracker id shared by thousands of buses, or
for the busiest stop of a large network. Here, regular groups use native windows after a single
shuffle. Oversized groups are range-partitioned, sorted and split into blocks. Each function runs
within the blocks, and a table with one summary per block supplies the contribution of the preceding
or following blocks. The results are identical to those of a native window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.lineage import materialize, materialize_with_count

MAX_GROUP_ROWS = "spark.stopwise.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
TASK_ROWS = "spark.stopwise.taskRows"
DEFAULT_TASK_ROWS = 250_000

BLOCK_COLUMN = "_block"

_POSITION_COLUMN = "_position"
_BLOCKS_PER_LIMIT = 10
_MIN_BLOCK_ROWS = 4


def max_group_rows(df: DataFrame) -> int:
    """Return the configured maximum number of rows of one group that a single task may process."""
    return max(
        int(df.sparkSession.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS))),
        _MIN_BLOCK_ROWS,
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, scaling the partition count with the estimated ``row_count`` to keep task size stable.

    Spark sizes tasks by their compressed input, which is a poor estimate for steps that explode or collect rows.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


@dataclass(frozen=True)
class WindowFunction:
    """A window function and the expressions that merge its per-block results.

    Attributes:
        call: The SQL function call.
        frame: The window frame clause.
        summary: The aggregate expression that summarizes a block.
        across: Builds the window function applied to a group's block summaries.
        combine: SQL template for the result, given the values ``inside`` the block and ``across`` blocks,
            and the block's ``summary``.
    """

    call: str
    frame: str
    summary: str
    across: Callable[[str], WindowFunction]
    combine: str

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        """Return the native SQL window expression."""
        return f"{self.call} OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {self.frame})"


def before(value: str) -> WindowFunction:
    """Return a window function for the last non-null value in the preceding rows."""
    return WindowFunction(
        call=f"last({value}, true)",
        frame="ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        summary=f"max_by({value}, IF(({value}) IS NULL, NULL, {_POSITION_COLUMN}))",
        across=before,
        combine="coalesce({inside}, {across})",
    )


def after(value: str) -> WindowFunction:
    """Return a window function for the first non-null value in the following rows."""
    return WindowFunction(
        call=f"lead({value}) IGNORE NULLS",
        frame="",
        summary=f"min_by({value}, IF(({value}) IS NULL, NULL, {_POSITION_COLUMN}))",
        across=after,
        combine="coalesce({inside}, {across})",
    )


def greatest_before(value: str) -> WindowFunction:
    """Return a window function for the maximum value in the preceding rows."""
    return WindowFunction(
        call=f"max({value})",
        frame="ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        summary=f"max({value})",
        across=greatest_before,
        combine="greatest({inside}, {across})",
    )


def running_sum(value: str) -> WindowFunction:
    """Return a window function for the cumulative sum of a non-null integer, including the current row."""
    return WindowFunction(
        call=f"sum({value})",
        frame="ROWS UNBOUNDED PRECEDING",
        summary=f"sum({value})",
        across=running_sum,
        combine="{inside} + {across} - {summary}",
    )


def total(value: str) -> WindowFunction:
    """Return a window function for the sum of a non-null integer over the entire group."""
    return WindowFunction(
        call=f"sum({value})",
        frame="ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
        summary=f"sum({value})",
        across=total,
        combine="{across}",
    )


def row_number() -> WindowFunction:
    """Return a window function for the 1-based row number within the group."""
    return running_sum("1")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and sorted in ascending order. Values are given as SQL expressions.

    Keys must not be null, and rows that tie in the sort order must be interchangeable.

    Attributes:
        whole: The rows of groups that fit in a single task.
        split: The rows of oversized groups, with their ``BLOCK_COLUMN``, or None if there are none.
        most_blocks: The approximate total block count, an upper bound on the blocks in any one group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    limit: int
    whole: DataFrame
    split: DataFrame | None = None
    split_is_stored: bool = False
    most_blocks: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        limit: int | None = None,
        sizes: DataFrame | None = None,
    ) -> OrderedGroups:
        """Build ordered groups, splitting those with more than ``limit`` rows into blocks.

        Args:
            sizes: A subset of the key columns and ``count``, an approximate upper bound on the size of matching
                groups. Pass it when cheap to compute, so that only the oversized groups are materialized.
                Otherwise all rows are materialized in order to count them.
        """
        limit = limit or max_group_rows(df)
        is_materialized = sizes is None
        if is_materialized:
            df, row_count = materialize_with_count(df)
            if row_count <= limit:
                return cls(keys, order_by, limit, df)
            sizes = df.groupBy(*keys).count()
        skewed_keys, row_count = LookupTable.observing(
            sizes.where(f"count > {limit}"), "sum(count)"
        )
        if not row_count:
            return cls(keys, order_by, limit, df)
        join_keys = sizes.drop("count").columns
        split_df = lookup_join(df, skewed_keys, join_keys, "left_semi")
        if not (is_materialized and skewed_keys.is_small):
            # A retried task may read shuffled rows in a different order, which would change their row ids.
            split_df, row_count = materialize_with_count(split_df)
        if not row_count:
            return cls(keys, order_by, limit, df)
        split_df, max_blocks = _range_partition_into_blocks(
            split_df, row_count, [*keys, *order_by], limit
        )
        return cls(
            keys,
            order_by,
            limit,
            lookup_join(df, skewed_keys, join_keys, "left_anti"),
            split_df,
            True,
            max_blocks,
        )

    def of_blocks(
        self, summaries: DataFrame, limit: int | None = None
    ) -> OrderedGroups:
        """Order block summaries (one row per key and ``block_no``), splitting them only if they exceed the limit."""
        limit = min(limit or self.limit, self.limit)
        if self.most_blocks <= limit:
            return OrderedGroups(self.keys, ["block_no"], limit, summaries)
        return OrderedGroups.of(summaries, self.keys, ["block_no"], limit)

    @property
    def rows(self) -> DataFrame:
        """All rows with the columns added so far."""
        if self.split is None:
            return self.whole
        return self.whole.unionByName(self.split.drop(BLOCK_COLUMN, _POSITION_COLUMN))

    def with_columns(self, **expressions: str) -> OrderedGroups:
        """Add or replace columns using row-wise SQL expressions."""
        columns = {name: F.expr(expr) for name, expr in expressions.items()}
        return self.map(lambda df: df.withColumns(columns))

    def where(self, condition: str) -> OrderedGroups:
        """Filter rows by the condition. Subsequent window functions see only the remaining rows."""
        return self.map(lambda df: df.where(condition))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a row-wise transformation, which must pass through any unknown columns."""
        return replace(
            self,
            whole=transform(self.whole),
            split=None if self.split is None else transform(self.split),
        )

    def within(self, *columns: str) -> OrderedGroups:
        """Subdivide the groups by additional key columns."""
        return replace(self, keys=[*self.keys, *columns])

    def window(self, **functions: WindowFunction) -> OrderedGroups:
        """Add a new column for each window function. Functions passed together are evaluated in one pass."""
        window_exprs = (
            f"{function.over(self.keys, self.order)} AS {name}"
            for name, function in functions.items()
        )
        split_df = None if self.split is None else self._window_in_blocks(functions)
        return replace(
            self,
            whole=self.whole.selectExpr("*", *window_exprs),
            split=split_df,
            split_is_stored=False,
        )

    def _window_in_blocks(self, functions: Mapping[str, WindowFunction]) -> DataFrame:
        # Materialize because the rows are read twice: for the summaries and for the result.
        df = self.split if self.split_is_stored else materialize(self.split)
        block_keys = [*self.keys, BLOCK_COLUMN]
        summary_exprs = []
        cross_block_functions = {}
        result_exprs = []
        for name, function in functions.items():
            aliases = {"summary": f"_summary_{name}", "across": f"_across_{name}"}
            summary_exprs.append(F.expr(f"{function.summary} AS {aliases['summary']}"))
            cross_block_functions[aliases["across"]] = function.across(
                aliases["summary"]
            )
            result_exprs.append(
                f"{function.combine.format(inside=function.over(block_keys, [_POSITION_COLUMN]), **aliases)} AS {name}"
            )
        summaries = df.groupBy(*self.keys, col(BLOCK_COLUMN).alias("block_no")).agg(
            *summary_exprs
        )
        summaries = self.of_blocks(summaries).window(**cross_block_functions).rows
        # Sorted rows compress so well that Spark would otherwise coalesce a group's blocks into one task or broadcast them.
        repartitioned_df = df.repartition(_shuffle_partitions(df), *block_keys)
        block_context = summaries.withColumnRenamed("block_no", BLOCK_COLUMN).hint(
            "shuffle_hash"
        )
        return repartitioned_df.join(block_context, block_keys).selectExpr(
            *df.columns, *result_exprs
        )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _range_partition_into_blocks(
    df: DataFrame, row_count: int, order_by: Sequence[str], limit: int
) -> tuple[DataFrame, int]:
    """Return globally sorted rows with increasing position and block ids, and an upper bound on the block count."""
    rows_per_block = max(limit // _BLOCKS_PER_LIMIT, _MIN_BLOCK_ROWS)
    num_partitions = min(_shuffle_partitions(df), math.ceil(row_count / rows_per_block))
    # The initial row id is a tiebreaker that lets range partitioning split a long run of identical rows.
    blocks_df = materialize(
        df.withColumn(_POSITION_COLUMN, monotonically_increasing_id())
        .repartitionByRange(num_partitions, *order_by, _POSITION_COLUMN)
        .sortWithinPartitions(*order_by)
        .withColumn(_POSITION_COLUMN, monotonically_increasing_id())
        .withColumn(BLOCK_COLUMN, F.expr(f"{_POSITION_COLUMN} DIV {rows_per_block}"))
    )
    return blocks_df, row_count // rows_per_block + 2 * num_partitions
