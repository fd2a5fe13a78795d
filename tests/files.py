"""Helpers to write an archive as job input files, and a store for fault injection."""

import os
from itertools import pairwise

import pyarrow.parquet as pq

from stopwise.sinks.parquet import ParquetStore
from tests.bruteforce.basics import groups


def write_day_files(root, lines, name="part"):
    """Write one text file to each daily partition and return the partition paths in date order."""
    by_day = sorted(groups(lines, "file_day").items())
    for (day,), day_lines in by_day:
        (root / day).mkdir(parents=True, exist_ok=True)
        (root / day / f"{name}.json").write_text(
            "".join(f"{line.body}\n" for line in day_lines), encoding="utf-8"
        )
    return [str(root / day) for (day,), _ in by_day]


class Feed:
    """Replays an archive's records in ``received_at`` order, writing one Parquet file per part."""

    def __init__(self, data_dir, folder, split_points=(0.3, 0.31, 0.6, 0.9)):
        records = pq.read_table(f"{data_dir}/gps_records.parquet").sort_by(
            "received_at"
        )
        bounds = [round(fraction * len(records)) for fraction in (0, *split_points, 1)]
        self.parts = [
            records.slice(start, end - start) for start, end in pairwise(bounds)
        ]
        self.folder, self.delivered = folder, 0
        folder.mkdir()

    def deliver(self, count=None):
        """Write the next ``count`` parts, or all remaining parts by default."""
        for part in self.parts[self.delivered :][:count]:
            self.delivered += 1
            path = self.folder / f"part-{self.delivered}.parquet"
            pq.write_table(part, path)
            # Spark's file source processes files in order of modification time.
            os.utime(path, (1_700_000_000 + self.delivered,) * 2)


class Killed(Exception):
    """Raised to simulate a killed job."""


class FailingStore(ParquetStore):
    """Raises ``Killed`` before writing to a directory whose path under the store root contains ``text``."""

    def __init__(self, store, text):
        super().__init__(store.spark, store.root)
        self.text = text

    def _write(self, df, folder, *args, **kwargs):
        if self.text in folder.removeprefix(self.root):
            raise Killed(folder)
        super()._write(df, folder, *args, **kwargs)


def list_parquet_files(folder):
    """Recursively list the Parquet file paths under a directory. Spark never reuses a file name."""
    return {
        os.path.join(path, name)
        for path, _, names in os.walk(folder)
        for name in names
        if name.endswith(".parquet")
    }
