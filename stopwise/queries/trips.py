"""Queries on the stages of trip matching and on match quality."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import quality
from stopwise.jobs.trajectories import store_trajectories
from stopwise.operators import driving, matching, trips
from stopwise.operators.simplify import simplify_paths
from stopwise.operators.visits import visit_trends
from stopwise.plans.archive import Archive
from stopwise.sources.gps import filter_on_grid


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's visits to its line's stop cells and whether the bus is nearing or leaving the terminal."""
    return visit_trends(Archive(spark, data_dir).plan.visits)


def directional_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into one-way trips where the distance to the terminal stops changing monotonically."""
    return Archive(spark, data_dir).plan.trips.select(*trips.TRIP_EXTENT_COLUMNS)


def sliding_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into trips with the sliding strategy, which resumes at the first visit after a trend break."""
    plan = Archive(spark, data_dir).plan
    segments = trips.split_sessions(
        plan.visits, plan.network.lines, trips.SplitStrategy.SLIDE
    )
    return trips.closed_trips(segments).select(*trips.TRIP_EXTENT_COLUMNS)


def open_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete last trip of each session, which trip splitting normally discards."""
    return trips.open_trips(Archive(spark, data_dir).plan.pieces)


def open_trip_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop arrivals of open trips, which ``stop_arrivals`` excludes."""
    plan = Archive(spark, data_dir).plan
    matches = matching.match_trips(
        trips.build_trips(plan.pieces.where(trips.IS_OPEN)), plan.network.lines
    )
    return matching.stop_arrivals(matching.with_arrivals(matches, plan.rules.max_hop_s))


def driven_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips as actually driven, from departure at the first stop to arrival at the farthest stop."""
    return Archive(spark, data_dir).plan.drives.select(*driving.DRIVE_EXTENT_COLUMNS)


def driven_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driven trip's arrival and departure times at the stops it passed, without extrapolation."""
    return Archive(spark, data_dir).plan.calls


def trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trajectory of each trip, with one row per ping."""
    archive = Archive(spark, data_dir)
    return store_trajectories(archive.plan, archive.new_store("trajectories"))


def simplify_trip_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's trajectory to the points needed to preserve its shape."""
    return simplify_paths(filter_on_grid(Archive(spark, data_dir).plan.points))


def trip_stop_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops at which each trip was observed along its matched stop list."""
    return Archive(spark, data_dir).plan.hits


def stop_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched trip's arrival at every stop, interpolating missed stops and extrapolating at both ends."""
    return Archive(spark, data_dir).plan.arrivals


def link_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs between adjacent stops, the fact table for headways and delays."""
    return Archive(spark, data_dir).plan.runs


def stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which trips pass stops, keyed by line, previous stop and stop."""
    return Archive(spark, data_dir).plan.events


def match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each line's matched trips by matching method, along with its unmatched trips."""
    return quality.compute_match_quality(Archive(spark, data_dir).plan.timed_trips)


def ping_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all GPS records by outcome: dropped at a given stage or included in a matched trip."""
    archive = Archive(spark, data_dir)
    return quality.ping_funnel(archive.records, archive.plan)


def cell_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matching results for 50, 100 and 200 m cells, to help tune the cell size."""
    return quality.sweep_cell_sizes(Archive(spark, data_dir).plan)


def stop_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often buses are observed at each stop. A low rate suggests a misplaced or obstructed stop."""
    archive = Archive(spark, data_dir)
    return quality.compute_detection_rates(archive.plan.arrivals, archive.network.stops)
