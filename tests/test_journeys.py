"""Tests for earliest arrivals on a synthetic network where each route starts at the previous route's last stop."""

from stopwise.operators.graphs import earliest_arrivals
from tests.compare import assert_same_rows
from tests.shuffles import shuffled


def test_earliest_arrivals_does_not_reshuffle_calls_per_leg(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    calls = (
        spark.range(9000)
        .selectExpr(
            "0L AS day",
            "id DIV 3000 AS route",
            "id DIV 10 AS trip",
            "id % 10 AS place",
            "id % 3000 AS t_ms",
        )
        .selectExpr("*", "9 * route + place AS node", "t_ms AS depart_ms")
    )
    with shuffled(spark) as shuffle_metrics:
        arrivals = earliest_arrivals(
            calls, spark.sql("SELECT 0L AS day, 0L AS node, 10L AS t_ms")
        )
    expected = [
        (0, 9 * route + hop, 10 * (route + 1) + hop, route + 1)
        for route in range(3)
        for hop in range(1, 10)
    ]
    assert_same_rows(arrivals, [(0, 0, 10, 0), *expected])
    assert shuffle_metrics.rows < 9000
