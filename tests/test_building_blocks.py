"""Tests for the generic operators on skewed data, where one hot key has most of the rows."""

import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from stopwise.operators.automata import Automaton, cut
from stopwise.operators.graphs import cheapest_journeys, connected_components
from stopwise.operators.joins import MAX_BROADCAST_BYTES, LookupTable, lookup_join
from stopwise.operators.ordered import (
    BLOCK_COLUMN,
    OrderedGroups,
    after,
    before,
    row_number,
    running_sum,
    total,
)
from stopwise.operators.proximity import find_nearby_sites, join_within_distance
from stopwise.operators.quantiles import percentiles
from stopwise.session import apply_defaults, ensure_shared_folder
from tests.bruteforce.basics import nearest_rank_percentile, components, vincenty
from tests.compare import assert_same_rows, collect_rows

# Every symbol permutes the states, so the current state always depends on the initial state.
MOVES = [
    [(1, False), (2, True), (0, False)],
    [(0, False), (2, False), (1, True)],
    [(2, True), (1, False), (0, False)],
    [(1, False), (0, False), (2, False)],
]


@pytest.fixture(scope="module")
def groups():
    """Return sorted (t, value) rows by key. The large group has long runs of duplicates and nulls."""
    rng = random.Random(3)

    def generate_rows(count):
        return [
            (t, rng.randrange(4) if t // 50 % 2 else None)
            for t in sorted(rng.sample(range(3 * count), count))
        ]

    return {
        "large": sorted(generate_rows(700) + [(-1, 1)] * 150, key=lambda row: row[0]),
        "small": generate_rows(20),
        "one": generate_rows(1),
    }


def create_shuffled_df(spark, rows, schema):
    return spark.createDataFrame(random.Random(4).sample(rows, len(rows)), schema)


@pytest.mark.parametrize("limit", [20, 100_000])
def test_window_functions_match_sequential_scan(spark, groups, limit):
    rows = [(key, *row) for key in groups for row in groups[key]]
    result = OrderedGroups.of(
        create_shuffled_df(spark, rows, "key string, t int, value int"),
        ["key"],
        ["t"],
        limit,
    ).window(
        earlier=before("value"),
        later=after("value"),
        place=row_number(),
        so_far=running_sum("t"),
        size=total("1"),
    )
    expected = []
    for key, rows in groups.items():
        times, values = zip(*rows, strict=True)
        for index, row in enumerate(rows):
            frames = values[:index][::-1], values[index + 1 :]
            prev_value, next_value = (
                next((value for value in frame if value is not None), None)
                for frame in frames
            )
            expected.append(
                (
                    key,
                    *row,
                    prev_value,
                    next_value,
                    index + 1,
                    sum(times[: index + 1]),
                    len(rows),
                )
            )
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize("limit", [20, 100_000])
def test_automaton_segmentation_matches_sequential_scan(spark, groups, limit):
    symbols = {
        key: [3 if value is None else value for _, value in rows]
        for key, rows in groups.items()
    }
    rows = [
        (key, position, symbol)
        for key in symbols
        for position, symbol in enumerate(symbols[key])
    ]
    ordered = OrderedGroups.of(
        create_shuffled_df(spark, rows, "key string, place int, symbol int"),
        ["key"],
        ["place"],
        limit,
    )
    expected = []
    for key in symbols:
        segment_no, state, positions = 0, 1, []
        for position, symbol in enumerate(symbols[key]):
            positions.append(position)
            next_state, is_boundary = MOVES[symbol][state]
            if is_boundary:
                expected.append((key, segment_no, state, positions))
                segment_no, positions = segment_no + 1, [position]
            state = next_state
        expected.append((key, segment_no, state, positions))
    assert_same_rows(
        cut(ordered, Automaton(MOVES), "1").select(
            "key", "piece_no", "state", "members.place"
        ),
        expected,
    )


def test_large_group_blocks_respect_row_limit(spark):
    skewed_df = spark.range(3000).selectExpr("IF(id < 2000, 0, id) AS key", "7 AS t")
    ordered = OrderedGroups.of(skewed_df, ["key"], ["t"], limit=100)
    assert ordered.whole.count() == 1000
    assert (
        ordered.split.groupBy("key", BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )


def test_large_group_blocks_are_distributed_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("IF(id < 3000, 0, id) AS key", "id AS t")
    numbered_df = (
        OrderedGroups.of(skewed_df, ["key"], ["t"], limit=200)
        .window(place=row_number())
        .rows
    )
    rows = collect_rows(numbered_df.select("key", "place", spark_partition_id()))
    rows_per_partition = Counter(
        partition_id for key, _, partition_id in rows if key == 0
    )
    assert (
        rows_per_partition.total() == 3000 and max(rows_per_partition.values()) < 1000
    )


def test_lookup_uses_skew_join_when_table_is_not_broadcast(
    spark, configure, no_broadcasts, capsys
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, id % 97, 0) AS key", "xxhash64(id) AS load"
    )
    lookup_df = spark.range(97).groupBy(col("id").alias("key")).count()
    totals_df = (
        lookup_join(facts_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum("count").alias("rows"), F.max("load"))
    )
    assert sum(row.rows for row in totals_df.collect()) == 20_000
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure(MAX_BROADCAST_BYTES, 10_000)
    assert LookupTable.of(spark.range(100)).is_small
    assert not LookupTable.of(
        spark.range(2).selectExpr("id", "repeat('x', 6000) AS name")
    ).is_small


def test_percentiles_are_exact_in_split_groups(spark, small_groups):
    rng = random.Random(5)
    values = {
        key: [rng.randrange(300) for _ in range(size)]
        for key, size in enumerate([1, 2, 20, 60, 900])
    }
    df = spark.createDataFrame(
        [(key, value) for key in values for value in values[key]], "key int, value int"
    )
    result_df = percentiles(
        df, ["key"], "value", {"least": 0, "p50": 50, "p85": 85, "most": 100}
    )
    assert_same_rows(
        result_df,
        [
            (
                k,
                len(v),
                min(v),
                nearest_rank_percentile(v, 50),
                nearest_rank_percentile(v, 85),
                max(v),
            )
            for k, v in values.items()
        ],
    )


def test_distance_join_finds_all_pairs_from_equator_to_pole(spark):
    rng = random.Random(6)
    areas = [(60, 0, 0.02), (121.49, 31.24, 0.02), (100, 80, 0.1), (70, 89.989, 80)]
    points = [
        (lon + rng.uniform(0, width), lat + rng.uniform(0, 0.01))
        for lon, lat, width in areas
        for _ in range(40)
    ]
    points_df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)], "a int, lon double, lat double"
    )
    pairs_df = (
        join_within_distance(
            points_df, points_df.toDF("b", "place_lon", "place_lat"), 400
        )
        .where("a < b")
        .select("a", "b")
    )
    all_pairs = combinations(enumerate(points), 2)
    assert_same_rows(
        pairs_df,
        [
            (a, b)
            for (a, point_a), (b, point_b) in all_pairs
            if vincenty(*point_a, *point_b) <= 400
        ],
    )


def test_site_with_many_positions_is_paired_by_nearest_position(spark):
    hub_df = spark.range(100_000).selectExpr(
        "'hub' AS site", "121.5D - id * 1e-8D AS lon", "31.2D AS lat"
    )
    other_sites = [
        ("east", 121.501, 31.2),
        ("east", 121.502, 31.2),
        ("west", 121.496, 31.2),
        ("far", 121.6, 31.2),
    ]
    pairs_df = find_nearby_sites(
        hub_df.union(spark.createDataFrame(other_sites, hub_df.schema)), 400
    )
    east_m = vincenty(121.5, 31.2, 121.501, 31.2)
    west_m = vincenty(121.5 - 99_999e-8, 31.2, 121.496, 31.2)
    assert_same_rows(pairs_df, [("east", "hub", east_m), ("hub", "west", west_m)])


def test_nearby_sites_with_many_positions_are_paired_without_cross_join(spark):
    def create_grid_df(site, east_edge):
        lon = f"{east_edge}D - id % 300 * 1e-6D AS lon"
        lat = "31.2D + id DIV 300 * 1e-6D AS lat"
        return spark.range(90_000).selectExpr(f"'{site}' AS site", lon, lat)

    north_east_df = create_grid_df("east", 121.501).withColumn(
        "lat", col("lat") + 0.001
    )
    pairs_df = find_nearby_sites(
        create_grid_df("west", 121.5).union(north_east_df), 400
    )
    assert_same_rows(
        pairs_df, [("east", "west", vincenty(121.5, 31.200299, 121.500701, 31.201))]
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = list(range(120))
    random.Random(7).shuffle(chain)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(400, 450)),
        (7, 7),
        (900, 900),
    ]
    edges += [(700 + n, 700 + (n + 1) % 9) for n in range(9)] * 2
    nodes = {node for a, b in edges if a != b for node in (a, b)}
    expected = [
        (node, min(component))
        for component in components(nodes, [e for e in edges if e[0] != e[1]])
        for node in component
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_journeys_minimize_cost_then_hops_and_handle_zero_cost_cycles(spark):
    routes = {
        "slow": [("a", 0), ("d", 9)],
        "fast": [("a", 0), ("b", 2), ("c", 4), ("d", 6)],
        "direct": [("a", 0), ("c", 4)],
    }
    routes |= {"free": [("d", 0), ("e", 0), ("d", 0)], "inbound": [("z", 0), ("a", 1)]}
    calls = [
        (route, hops, node, cost, hops)
        for route, stops in routes.items()
        for hops, (node, cost) in enumerate(stops)
    ]
    result_df = cheapest_journeys(
        spark.createDataFrame(
            calls, "route string, place int, node string, cost bigint, hops bigint"
        ),
        spark.createDataFrame([("a",)], "node string"),
    )
    assert_same_rows(
        result_df, [("a", 0, 0), ("b", 2, 1), ("c", 4, 1), ("d", 6, 2), ("e", 6, 3)]
    )


def test_cluster_session_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_defaults_do_not_override_user_config(spark, configure):
    configure("spark.sql.files.openCostInBytes", "7m")
    apply_defaults(spark)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "7m"
