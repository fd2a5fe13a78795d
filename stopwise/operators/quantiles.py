"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.lineage import materialize_with_count
from stopwise.operators.ordered import (
    OrderedGroups,
    repartition_by_keys,
    max_group_rows,
    running_sum,
    total,
)


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percents: Mapping[str, int],
    count_column: str = "n",
) -> DataFrame:
    """Return each group's size n and nearest-rank percentiles: the values at 1-based rank ceil(percent * n / 100).

    ``percents`` maps output columns to percents; 0 gives the minimum. Rows are pre-aggregated into value
    counts before the shuffle, and the ranks come from a running sum over those counts.
    """
    value_counts = df.groupBy(*keys, value_column).agg(count("*").alias("copies"))
    ranked = OrderedGroups.of(value_counts, keys, [value_column]).window(
        last_rank=running_sum("copies"), size=total("copies")
    )
    percentile_exprs = (
        F.min(
            when(100 * col("last_rank") >= percent * col("size"), col(value_column))
        ).alias(name)
        for name, percent in percents.items()
    )
    return ranked.rows.groupBy(*keys).agg(
        F.sum("copies").alias(count_column), *percentile_exprs
    )


def medians(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    count_column: str = "n",
) -> DataFrame:
    """Return each group's size n and the median of each column, at rank ceil(n / 2). Inputs must not be null.

    Intended for high-cardinality columns, where pre-aggregating value counts would hold nearly all rows in memory.
    Regular groups are sorted in fixed-size tasks, and only oversized groups fall back to ``percentiles``.
    """
    df, row_count = materialize_with_count(df.select(*keys, *value_columns))
    group_sizes = df.groupBy(*keys).count()
    skewed_keys, skewed_key_count = LookupTable.observing(
        group_sizes.where(f"count > {max_group_rows(df)}"), "count(*)"
    )
    median_exprs = (
        expr(f"sort_array(collect_list({name}))[int((count(*) - 1) DIV 2)] AS {name}")
        for name in value_columns
    )
    regular_df = repartition_by_keys(
        lookup_join(df, skewed_keys, keys, "left_anti"), keys, row_count
    )
    regular_medians = regular_df.groupBy(*keys).agg(
        count("*").alias(count_column), *median_exprs
    )
    if not skewed_key_count:
        return regular_medians
    unpivoted_df = lookup_join(df, skewed_keys, keys, "left_semi").unpivot(
        list(keys), list(value_columns), "_column", "_value"
    )
    return regular_medians.unionByName(
        percentiles(
            unpivoted_df, [*keys, "_column"], "_value", {"_median": 50}, count_column
        )
        .groupBy(*keys, count_column)
        .agg(
            *(
                expr(f"max(IF(_column = '{name}', _median, NULL)) AS {name}")
                for name in value_columns
            )
        )
    )
