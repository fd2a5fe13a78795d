"""Queries that fit models to the archive. Predictions are evaluated on held-out runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics.links import compute_run_time_percentiles
from stopwise.models import lateness, link_kinds, progress, route_shapes, travel_time
from stopwise.operators.matching import LINK_KEY
from stopwise.operators.trips import TRIP_ID_COLUMNS
from stopwise.plans.archive import Archive

# Train/test cutoff: models train on samples that end before it and predict those that start at or after it.
DEFAULT_CUTOFF_MS = int(datetime(2024, 3, 1, tzinfo=UTC).timestamp()) * 1000


def predict_link_times(
    spark: SparkSession, data_dir: str, cut_ms: int = DEFAULT_CUTOFF_MS
) -> DataFrame:
    """Return the actual and predicted duration of each observed run after the cutoff."""
    archive = Archive(spark, data_dir)
    links = travel_time.build_stretches(archive.network.stops, stops_ahead=1)
    predicted = travel_time.backtest(
        archive.plan.observed_runs, links, cut_ms, archive.new_store("link-time-model")
    )
    return predicted.select(
        *TRIP_ID_COLUMNS, "run_no", *LINK_KEY, "duration_ms", "predicted_ms"
    )


def predict_arrival_times(
    spark: SparkSession, data_dir: str, cut_ms: int = DEFAULT_CUTOFF_MS
) -> DataFrame:
    """Return the actual and predicted travel time to the third stop ahead for each departure after the cutoff."""
    archive, stops_ahead = Archive(spark, data_dir), 3
    samples = travel_time.build_look_ahead_cases(archive.plan.arrivals, stops_ahead)
    stretches = travel_time.build_stretches(archive.network.stops, stops_ahead)
    predicted = travel_time.backtest(
        samples, stretches, cut_ms, archive.new_store("arrival-time-model")
    )
    return predicted.selectExpr(
        *TRIP_ID_COLUMNS,
        "arrival_no",
        "target_stop",
        "duration_ms AS actual_ms",
        "predicted_ms"
    )


def predict_late_runs(
    spark: SparkSession, data_dir: str, cut_ms: int = DEFAULT_CUTOFF_MS
) -> DataFrame:
    """Return the predicted probability of lateness and the true label for each observed run after the cutoff."""
    archive = Archive(spark, data_dir)
    store = archive.new_store("lateness-model")
    scored = lateness.backtest(
        archive.plan.observed_runs, archive.rules.delay_factor, cut_ms, store
    )
    return scored.select(*TRIP_ID_COLUMNS, "run_no", "std_ms", "late", "probability")


def cluster_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group links into four clusters by the length and variability of their observed run times."""
    return link_kinds.cluster_links(
        compute_run_time_percentiles(Archive(spark, data_dir).plan.observed_runs)
    )


def most_likely_stop_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trip's most likely stop sequence and times, including trips that strict matching rejects."""
    archive = Archive(spark, data_dir)
    return progress.infer_stop_sequence(archive.plan.points, archive.network.stops)


def learn_route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the actual path of each line, as ordered vertices from its first stop to its last."""
    plan = Archive(spark, data_dir).plan.keep("pings")
    return route_shapes.infer_route_shapes(plan.pings, plan.runs, plan.network.stops)
