"""Predict the travel time over a stretch, from one stop to a later stop on the same stop list.

A stretch's own history is its best predictor, and the historical median minimises the absolute error.
Estimates for stretches with little or no history are shrunk towards a regression of time on length, fitted to all
stretches. The model is stored as a per-stretch table and a coefficient table, so prediction is a join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from stopwise.functions.geodesy import distance_m
from stopwise.operators.joins import lookup_join
from stopwise.operators.lineage import materialize
from stopwise.operators.network import STOP_LIST_KEY
from stopwise.operators.quantiles import percentiles
from stopwise.operators.trips import TRIP_KEY, TRIP_ID_COLUMNS
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.schemas import Table

STRETCH_KEY = [*STOP_LIST_KEY, "from_seq"]

STRETCH_HISTORY = Table(
    "stretch_history",
    "line_no string, direction int, from_seq int, n bigint, log_ms double",
)
LENGTH_MODEL = Table(
    "length_model", "from_start boolean, slope double, intercept double"
)

# Approximate time cost of a stop, expressed as driving distance. It also keeps the logarithm finite.
_STOP_M = 100
# Weight of the regression prior, as an equivalent number of observations of the stretch.
_PRIOR_WEIGHT = 0.5
# 18 km/h, the fallback for a network with no history.
_DEFAULT_MS_PER_M = 200


def build_stretches(stops: DataFrame, stops_ahead: int) -> DataFrame:
    """Compute the ``log_length`` of the stretch from each stop to the stop at ``stop_seq + stops_ahead``.

    ``from_start`` flags the first stop of a stop list, where the measured time excludes the layover.
    """
    stretch_window = (
        "PARTITION BY line_no, direction ORDER BY bigint(stop_seq)"
        f" RANGE BETWEEN CURRENT ROW AND {stops_ahead - 1} FOLLOWING"
    )
    return stops.withColumn(
        "hop_m", distance_m("lng", "lat", "next.lng", "next.lat")
    ).selectExpr(
        *STOP_LIST_KEY,
        "stop_seq AS from_seq",
        "place = 0 AS from_start",
        f"ln(coalesce(sum(hop_m) OVER ({stretch_window}), 0) + {_STOP_M}) AS log_length",
    )


def build_look_ahead_cases(arrivals: DataFrame, stops_ahead: int) -> DataFrame:
    """Pair observed arrivals with a later observed arrival of the same trip at exactly ``stop_seq + stops_ahead``."""
    target_window = (
        Window.partitionBy(*TRIP_KEY)
        .orderBy(col("stop_seq").cast("bigint"))
        .rangeBetween(stops_ahead, stops_ahead)
    )
    return (
        arrivals.where("source = 'observed'")
        .withColumn(
            "target",
            F.min(struct("arrival_no", "stop_name", "t_ms")).over(target_window),
        )
        .where("target.arrival_no > arrival_no")
        .selectExpr(
            *TRIP_ID_COLUMNS,
            "arrival_no",
            *STOP_LIST_KEY,
            "stop_seq AS from_seq",
            "target.stop_name AS target_stop",
            "t_ms AS from_ms",
            "target.t_ms AS to_ms",
            "target.t_ms - t_ms AS duration_ms",
        )
    )


def train(examples: DataFrame, stretches: DataFrame, store: ParquetStore) -> None:
    """Fit the model to the ``duration_ms`` of the examples and save it."""
    medians = percentiles(examples, STRETCH_KEY, "duration_ms", {"median_ms": 50})
    store.replace(
        STRETCH_HISTORY,
        medians.selectExpr("*", "ln(greatest(median_ms, 1000)) AS log_ms"),
    )
    # Clamp the slope to stabilise fits on very few stretches. Round so that summation order doesn't affect the result.
    slope_sql = (
        "least(greatest(coalesce(regr_slope(log_ms, log_length), 1D), 0D), 1.5D)"
    )
    coefficients = (
        store.read(STRETCH_HISTORY)
        .join(stretches, STRETCH_KEY)
        .groupBy("from_start")
        .agg(
            expr(f"bround({slope_sql}, 6) AS slope"),
            expr(
                f"bround(avg(log_ms) - {slope_sql} * avg(log_length), 6) AS intercept"
            ),
        )
    )
    store.replace(LENGTH_MODEL, coefficients)


def predict(
    examples: DataFrame, stretches: DataFrame, store: ParquetStore
) -> DataFrame:
    """Add ``predicted_ms`` from the saved model. The prediction depends only on the example's stretch."""
    prior_sql = f"coalesce(intercept + slope * log_length, log_length + ln({_DEFAULT_MS_PER_M}))"
    weighted_mean_sql = f"(coalesce(n * log_ms, 0) + {_PRIOR_WEIGHT}D * {prior_sql}) / (coalesce(n, 0) + {_PRIOR_WEIGHT}D)"
    predictions = (
        stretches.join(store.read(STRETCH_HISTORY), STRETCH_KEY, "left")
        # Safe to broadcast: one row for first stops and one for all others.
        .join(broadcast(store.read(LENGTH_MODEL)), "from_start", "left").selectExpr(
            *STRETCH_KEY, f"rint(exp({weighted_mean_sql})) AS predicted_ms"
        )
    )
    return lookup_join(examples, predictions, STRETCH_KEY)


def backtest(
    examples: DataFrame, stretches: DataFrame, cutoff_ms: int, store: ParquetStore
) -> DataFrame:
    """Train on the examples that ended before the cutoff, and predict those that start at or after it."""
    examples = materialize(examples)
    stretches = materialize(stretches)
    train(examples.where(f"to_ms < {cutoff_ms}"), stretches, store)
    return predict(examples.where(f"from_ms >= {cutoff_ms}"), stretches, store)
