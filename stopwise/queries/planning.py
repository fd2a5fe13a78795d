"""Queries for service planning and fleet utilisation."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.analytics import planning, schedule
from stopwise.jobs import delivery, gtfs
from stopwise.operators.sessions import sessions
from stopwise.plans.archive import Archive
from stopwise.session import new_work_path
from stopwise.sources.schemas import TIMETABLE


def service_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last service at each stop on each date."""
    return planning.compute_service_spans(Archive(spark, data_dir).plan.calls)


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headways over three times the typical value for their stop and date, which suggest missing buses."""
    return planning.find_service_gaps(Archive(spark, data_dir).plan.headways)


def observed_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and conservative travel times from a line's first stop to each later stop, by departure hour."""
    return planning.build_observed_timetable(Archive(spark, data_dir).plan.drives)


def short_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that turned back before the end of their line, with the number of stops left unserved."""
    return planning.find_short_turns(Archive(spark, data_dir).plan.matches)


def peak_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak vehicle requirement: the maximum number of buses in service at once, per line and date."""
    return planning.peak_buses(Archive(spark, data_dir).plan.trips)


def vehicle_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each bus's daily working time spent driving trips, not counting layovers as driving."""
    plan = Archive(spark, data_dir).plan
    return planning.compute_vehicle_utilisation(
        sessions(plan.pings, plan.rules), plan.drives
    )


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driven trip's deviation from the published timetable."""
    archive = Archive(spark, data_dir)
    return schedule.compute_schedule_adherence(
        archive.plan.drives, schedule.get_planned_calls(archive.table(TIMETABLE))
    )


def service_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return planned trips, driven trips and excess wait time per line, direction and date."""
    archive = Archive(spark, data_dir)
    return delivery.report_delivery(archive, archive.new_store("delivery"))


def export_gtfs_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the driven trips as GTFS tables for journey planners, then read back and return the stop times."""
    feed_dir = new_work_path(spark, "gtfs")
    gtfs.export_feed(Archive(spark, data_dir).plan, feed_dir)
    return gtfs.read_feed_table(spark, feed_dir, gtfs.STOP_TIMES)
