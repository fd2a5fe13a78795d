"""Tests for medians of high-cardinality columns."""

import random

from stopwise.operators.ordered import TASK_ROWS
from stopwise.operators.quantiles import medians
from tests.compare import assert_same_rows


def test_medians_are_exact_for_regular_and_oversized_groups(spark, small_groups):
    rng = random.Random(3)
    points = {
        size: [(rng.random(), float(rng.randrange(9))) for _ in range(size)]
        for size in (1, 2, 5, 60, 61, 200)
    }
    df = spark.createDataFrame(
        [(key, *p) for key, group in points.items() for p in group],
        "key int, x double, y double",
    )
    expected = [
        (n, n, *(sorted(axis)[(n - 1) // 2] for axis in zip(*group, strict=True)))
        for n, group in points.items()
    ]
    assert_same_rows(medians(df, ["key"], ["x", "y"]), expected)


def test_partition_count_scales_with_row_count(spark, configure):
    configure(TASK_ROWS, 100)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(100 * num_partitions).selectExpr("id DIV 5 AS key", "id AS x")
    assert medians(df, ["key"], ["x"]).rdd.getNumPartitions() == num_partitions
