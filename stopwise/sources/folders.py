"""Helpers and readers for daily directories of GPS JSON lines, on any Hadoop-compatible file system.

Each daily directory is named after the date its data was received, as ``20240302`` or ``file_day=20240302``.
"""

import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_DAY_FOLDER_PATTERN = re.compile(r"(?:file_day=)?(\w[\w-]*)")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def file_day(folder: str) -> str:
    """Extract the ``file_day`` value from a daily directory's path."""
    match = _DAY_FOLDER_PATTERN.fullmatch(folder.rstrip("/").rpartition("/")[2])
    if not match:
        raise ValueError(f"not the name of a day folder: {folder}")
    return match[1]


def list_day_folders(spark: SparkSession, root: str) -> list[str]:
    """List the daily directories under ``root``, earliest first."""
    names = (
        name
        for name in list_folder(spark, root)
        if not name.startswith("_") and _DAY_FOLDER_PATTERN.fullmatch(name)
    )
    return sorted((f"{root}/{name}" for name in names), key=file_day)


def read_day(spark: SparkSession, folder: str) -> DataFrame:
    """Read a daily directory's text files into a ``body`` column, one row per line."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"no such day folder: {folder}")
    return spark.read.text(folder, lineSep="\n").toDF("body")


def watch_days(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ``file_day`` and ``body`` of every line in files that arrive under ``root``."""
    lines = spark.readStream.text(root, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr(
        r"regexp_extract(_metadata.file_path, r'([^/=]+)/[^/]+$') AS file_day",
        "value AS body",
    )
