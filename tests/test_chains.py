"""Tests for the distance join and chain traversal used to split reports with a shared ID into tracks."""

import random
from itertools import pairwise

from stopwise.operators.graphs import find_chain_heads
from stopwise.operators.proximity import join_within_distance
from tests.compare import assert_same_rows
from tests.shuffles import shuffled


def test_finds_chain_heads_with_one_join_per_pointer_doubling_step(
    spark, no_broadcasts
):
    nodes = random.Random(4).sample(range(1000), 133)
    chains = [nodes[:2], nodes[2:5], nodes[5:]]
    edges_df = spark.createDataFrame(
        [edge for chain in chains for edge in pairwise(chain)], "a int, b int"
    )
    with shuffled(spark) as shuffle_metrics:
        heads_df = find_chain_heads(edges_df)
    assert_same_rows(
        heads_df, [(node, chain[0]) for chain in chains for node in chain[1:]]
    )
    assert shuffle_metrics.rows <= 2 * 8 * len(nodes)


def test_distance_join_replicates_each_place_to_only_four_tiles(spark, no_broadcasts):
    points_df = spark.range(100).selectExpr(
        "100D + id / 10D AS lon", "30D + id / 10D AS lat"
    )
    with shuffled(spark) as shuffle_metrics:
        assert (
            len(
                join_within_distance(
                    points_df, points_df.toDF("place_lon", "place_lat"), 400
                ).collect()
            )
            == 100
        )
    assert shuffle_metrics.rows == 100 + 4 * 100
