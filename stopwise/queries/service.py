"""Queries on service quality: headways, delays and running times."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import fleet, links, service, sketches
from stopwise.operators.assignments import assignments_as_driven, assignments_as_of
from stopwise.operators.delays import link_delays
from stopwise.plans.archive import Archive
from stopwise.plans.trips import TripPlan
from stopwise.sources.schemas import ASSIGNMENT_CHANGES


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive buses at each stop."""
    return Archive(spark, data_dir).plan.headways


def link_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's baseline run time, plus its mean run time and delay rate by hour of day."""
    return Archive(spark, data_dir).plan.delays


def link_delays_as_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly link delays, matching each bus to the line it was assigned to at the time."""
    archive = Archive(spark, data_dir)
    trackers = archive.network.trackers
    changes = archive.table(ASSIGNMENT_CHANGES)
    network = archive.network.reassigned(
        lambda pings: assignments_as_of(pings, trackers, changes)
    )
    return TripPlan(archive.pings, network, archive.rules).delays


def link_delays_as_driven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly link delays, including unregistered and misregistered buses on their inferred lines."""
    archive = Archive(spark, data_dir)
    all_pings = archive.plan.keep("pings").pings
    trackers = archive.network.trackers
    inferred_lines = fleet.infer_lines(all_pings, archive.network)
    network = archive.network.reassigned(
        lambda pings: assignments_as_driven(pings, trackers, inferred_lines)
    )
    return TripPlan(all_pings, network, archive.rules).delays


def observed_link_delays_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link delays per date from observed runs only, so that estimated times can't affect the baseline."""
    archive = Archive(spark, data_dir)
    return link_delays(
        archive.plan.observed_runs, archive.rules.delay_factor, ["service_date"]
    ).drop("last_date")


def delay_factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's delay rate over a range of delay factors, to help tune the factor."""
    return links.sweep_delay_factors(Archive(spark, data_dir).plan.runs)


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late runs and lost time by line and hour, with subtotals and a network total."""
    archive = Archive(spark, data_dir)
    return links.rollup_delays(archive.plan.runs, archive.rules.delay_factor)


def worst_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 links by lost time for each date."""
    return links.rank_worst_links(Archive(spark, data_dir).plan.runs)


def link_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of each link's observed run times and the buffer time that riders must allow."""
    return links.compute_run_time_percentiles(
        Archive(spark, data_dir).plan.observed_runs
    )


def approx_link_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate each link's run-time quantiles."""
    archive = Archive(spark, data_dir)
    store = archive.new_store("link-times")
    store.replace_dates(
        sketches.LINK_TIME_SKETCHES,
        sketches.build_link_time_sketches(archive.plan.runs),
    )
    return sketches.estimate_link_time_quantiles(
        store.read(sketches.LINK_TIME_SKETCHES)
    )


def link_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed speed between adjacent stops by hour of day, including time spent stationary."""
    archive = Archive(spark, data_dir)
    return links.compute_link_speeds(archive.plan.observed_runs, archive.network.stops)


def link_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect observed runs that took far longer than usual for their link, such as breakdowns."""
    return links.detect_incidents(Archive(spark, data_dir).plan.observed_runs)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which several consecutive buses, on any line, were slow between the same two stops."""
    return links.find_congestion_episodes(Archive(spark, data_dir).plan.observed_runs)


def link_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each link was significantly slower or faster on a date than on the preceding dates."""
    return links.detect_run_time_shifts(Archive(spark, data_dir).plan.observed_runs)


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway regularity and the expected wait for a randomly arriving rider, per stop and date."""
    return service.compute_headway_regularity(Archive(spark, data_dir).plan.headways)


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect buses that pass a stop within a minute of another bus of the same line and direction."""
    return service.detect_bunching(Archive(spark, data_dir).plan.arrivals)


def bus_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect buses that overtook another bus of the same line and direction between two stops."""
    return service.detect_overtakes(Archive(spark, data_dir).plan.observed_runs)


def gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the extra run time per minute of headway, which shows where bunching builds up."""
    return service.compute_headway_sensitivity(
        Archive(spark, data_dir).plan.observed_runs
    )


def corridor_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute combined headways on corridors shared by several lines."""
    return service.compute_corridor_headways(Archive(spark, data_dir).plan.runs)


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait times for transfers between lines at shared stops."""
    return service.compute_transfer_waits(Archive(spark, data_dir).plan.arrivals)


def trip_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-to-end running times by line, direction and departure hour."""
    return service.compute_running_times(Archive(spark, data_dir).plan.timed_trips)


def buses_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buses in service on each line at 15-minute intervals."""
    return service.count_buses_in_service(Archive(spark, data_dir).plan.trips)
