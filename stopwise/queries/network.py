"""Queries on stops, lines and the fleet."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import connectivity, quality
from stopwise.jobs import network_model
from stopwise.operators import network
from stopwise.plans.archive import Archive


def line_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered stops of each line and direction, keeping the last of any duplicate entries."""
    return network.collect_stop_lists(Archive(spark, data_dir).network.listed_stops)


def line_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminals of each line's main direction, which are used to determine the direction of travel."""
    return network.find_terminals(Archive(spark, data_dir).network.listed_stops)


def line_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's directed links between cells, with the stop names at both ends."""
    return network.cell_links(Archive(spark, data_dir).network.stops)


def line_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's stop cells and the number of lines that share each cell."""
    return network.line_cells(Archive(spark, data_dir).network.lines.rows)


def vehicle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fleet table to one line per tracker, resolving conflicting entries."""
    return network.vehicle_lines(Archive(spark, data_dir).network.bus_fleet)


def build_network_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookup tables needed for matching and use them to report which lines are ready."""
    archive = Archive(spark, data_dir)
    store = archive.new_store("network-model")
    network_model.build_model(archive.network, store)
    return network_model.check_readiness(store)


def stop_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the stop and fleet tables that cause buses to be dropped or mismatched."""
    return quality.audit_stop_table(Archive(spark, data_dir).network)


def walking_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of differently named stops within 400 m of each other."""
    return connectivity.walking_transfers(Archive(spark, data_dir).network.stops)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop graph, each named after its hub."""
    return connectivity.find_stop_components(Archive(spark, data_dir).network.stops)


def fewest_rides_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides from the hub to each stop."""
    return connectivity.compute_min_rides(Archive(spark, data_dir).network.stops)


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest in-vehicle time from the hub to each stop, using run times measured from GPS."""
    archive = Archive(spark, data_dir)
    return connectivity.compute_travel_times(archive.plan.runs, archive.network.stops)


def hub_journey_times(
    spark: SparkSession, data_dir: str, start_hour: int = 8
) -> DataFrame:
    """Compute each date's fastest morning journey from the hub to each stop on driven trips, including waits."""
    archive = Archive(spark, data_dir)
    return connectivity.compute_journey_times(
        archive.plan.calls, archive.network.stops, start_hour
    )
