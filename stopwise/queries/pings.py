"""Queries on GPS records before they are matched to trips."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import fleet, places, sketches
from stopwise.functions.grid import cell_id, mesh_id
from stopwise.jobs.ingest import quarantine_delivery
from stopwise.models.devices import assign_device_tracks
from stopwise.operators import repair, sessions, tracks
from stopwise.operators.assignments import assignments_as_of
from stopwise.plans.archive import Archive
from stopwise.sources import gps
from stopwise.sources.schemas import ASSIGNMENT_CHANGES, GPS_LINES


def clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records with a tracker ID, finite coordinates and a valid timestamp into pings, keeping duplicates."""
    return gps.clean_pings(Archive(spark, data_dir).records, ["record_id"])


def repaired_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pings, correcting and flagging 1024-week GPS rollovers and negated or swapped coordinates."""
    pings = gps.clean_pings(
        Archive(spark, data_dir).records, ["record_id", "received_at"]
    )
    return repair.repair_positions(repair.repair_clocks(pings)).drop("received_at")


def quarantine_ping_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the JSON lines that can't be decoded, each with its first applicable rejection reason."""
    archive = Archive(spark, data_dir)
    return quarantine_delivery(
        archive.table(GPS_LINES), archive.new_store("quarantine")
    )


def ping_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's map mesh and grid cell, or null for positions outside the grid."""
    pings = clean_pings(spark, data_dir)
    return pings.select(
        "record_id",
        mesh_id("lon", "lat").alias("mesh"),
        cell_id("lon", "lat").alias("cell"),
    )


def mesh_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's coverage of each map mesh that it reports from."""
    archive = Archive(spark, data_dir)
    return places.compute_mesh_coverage(archive.pings, archive.rules.cell_size_m)


def ping_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and implied speed between a tracker's consecutive pings, flagging GPS jumps."""
    archive = Archive(spark, data_dir)
    return tracks.ping_steps(archive.pings, tracker_sizes=archive.tracker_sizes)


def vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracker's sessions, split at inactivity gaps of more than an hour."""
    archive = Archive(spark, data_dir)
    return sessions.sessions(archive.pings, archive.rules)


def resample_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each session's track to about one point every five seconds."""
    return tracks.resample(Archive(spark, data_dir).plan.session_pings)


def snap_pings_to_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each distinct ping to the nearest point on the stop-to-stop segments of its line."""
    snapped = Archive(spark, data_dir).plan.snapped
    return snapped.select(
        "monitor_id",
        *gps.PING_ORDER,
        "line_no",
        "direction",
        "from_seq",
        "snap_lon",
        "snap_lat"
    )


def off_route_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a bus stays off route, such as detours and depot runs."""
    return fleet.off_route_episodes(Archive(spark, data_dir).plan.snapped)


def vehicle_daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance driven per bus and day, excluding GPS jumps."""
    archive = Archive(spark, data_dir)
    return fleet.compute_daily_mileage(
        tracks.ping_steps(archive.pings, tracker_sizes=archive.tracker_sizes),
        archive.network,
    )


def tracker_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, malformed, off-grid, late and future-dated records per tracker and day."""
    return fleet.compute_tracker_health(Archive(spark, data_dir).records)


def shared_tracker_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pings of tracker IDs used by several buses at once into per-device tracks."""
    return assign_device_tracks(Archive(spark, data_dir).records)


def infer_vehicle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each tracker's daily line from its track and return it alongside the registered line."""
    archive = Archive(spark, data_dir)
    return fleet.infer_lines(archive.pings, archive.network)


def ping_assignments_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ping to its bus's line assignment as of the ping's timestamp."""
    archive = Archive(spark, data_dir)
    pings = gps.clean_pings(archive.records, ["record_id"]).select(
        "record_id", "monitor_id", "t_ms"
    )
    return assignments_as_of(
        pings, archive.network.trackers, archive.table(ASSIGNMENT_CHANGES)
    )


def cell_speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported speeds by grid cell and hour of day as a measure of congestion."""
    archive = Archive(spark, data_dir)
    return places.compute_speed_map(archive.records, archive.rules.cell_size_m)


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bus dwell times in each stop cell of their line, including terminal layovers."""
    archive = Archive(spark, data_dir)
    return places.compute_dwell_times(archive.plan.session_pings, archive.network)


def stop_position_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed stopping position near each stop and its distance from the recorded position."""
    archive = Archive(spark, data_dir)
    return places.compute_stop_drift(
        gps.stationary_pings(archive.records), archive.network
    )


def standing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depots and unlisted stops: connected cells away from known stops where buses are often stationary."""
    archive = Archive(spark, data_dir)
    return places.standing_zones(gps.stationary_pings(archive.records), archive.network)


def signal_dead_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells where moving buses stop reporting for five minutes to an hour."""
    archive = Archive(spark, data_dir)
    return places.find_dead_zones(archive.pings, archive.rules.cell_size_m)


def approx_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of the ingestion lag of GPS records."""
    return sketches.estimate_report_lag(
        gps.clean_pings(Archive(spark, data_dir).records, ["received_at"])
    )


def approx_cell_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate the number of distinct buses per grid cell."""
    archive = Archive(spark, data_dir)
    store = archive.new_store("cell-trackers")
    daily_sketches = sketches.build_cell_tracker_sketches(
        archive.pings, archive.rules.cell_size_m
    )
    store.replace_dates(sketches.CELL_TRACKER_SKETCHES, daily_sketches)
    return sketches.estimate_trackers_per_cell(
        store.read(sketches.CELL_TRACKER_SKETCHES)
    )


def approx_heavy_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tracker IDs with a disproportionate share of records, such as IDs shared by many devices."""
    return sketches.find_heavy_hitter_trackers(Archive(spark, data_dir).records)
