"""Shared fixtures: a Spark session, a synthetic town dataset and a sample dataset from ``TEST_DATA_DIR``."""

import os
import sys
from dataclasses import dataclass

import pytest

from stopwise.cli import QUERY_MODULES, get_archive_queries
from stopwise.operators.joins import MAX_BROADCAST_BYTES
from stopwise.operators.ordered import MAX_GROUP_ROWS
from stopwise.plans.archive import Archive
from stopwise.session import apply_defaults, session_builder
from stopwise.sinks.parquet import ParquetStore
from tests.bruteforce.chain import ReferencePipeline
from tests.compare import load_tables
from tests.town import write_town_tables

# The tests run thousands of tiny tasks, so skip the optimizing JIT compiler and reduce process startup overhead.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    + (
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
        if sys.platform == "linux"
        else ""
    )
)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("stopwise-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use an unusual UTC offset to verify that results don't depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_defaults(session)
    yield session
    session.stop()


@dataclass
class Dataset:
    """An archive paired with its reference pipeline. Queries share the archive's materialized stages."""

    archive: Archive
    chain: ReferencePipeline

    @classmethod
    def open(cls, spark, data_dir):
        archive = Archive(spark, str(data_dir))
        archive.plan.keep("pings", "pieces", "matches", "timed_trips")
        return cls(archive, ReferencePipeline(load_tables(data_dir)))

    @property
    def plan(self):
        return self.archive.plan

    def query(self, name, **kwargs):
        with pytest.MonkeyPatch.context() as patch:
            for module in QUERY_MODULES:
                patch.setattr(module, "Archive", lambda spark, data_dir: self.archive)
            return get_archive_queries()[name](
                self.archive.spark, self.archive.data_dir, **kwargs
            )


@pytest.fixture(scope="session")
def town(spark, tmp_path_factory):
    return Dataset.open(spark, write_town_tables(tmp_path_factory.mktemp("town")))


@pytest.fixture(scope="session")
def sample(spark):
    return Dataset.open(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override Spark config options for one test and restore them afterwards."""
    saved_options = []

    def set_option(name, value):
        saved_options.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, str(value))

    yield set_option
    for name, old_value in reversed(saved_options):
        spark.conf.unset(name) if old_value is None else spark.conf.set(name, old_value)


@pytest.fixture
def small_groups(configure):
    """Treat any group of more than 60 rows as too large for a single task."""
    configure(MAX_GROUP_ROWS, 60)


@pytest.fixture
def no_broadcasts(configure):
    """Disable size-based broadcast joins."""
    configure(MAX_BROADCAST_BYTES, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
