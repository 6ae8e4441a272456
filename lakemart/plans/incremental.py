"""Incremental loads that survive restarts: an append-only silver and a record-keyed silver.

A run writes the rows of the files it takes as one partition, ``run=<id>``, of a
Parquet table, and then their names as one file of a second table.  Rows count
only if their run has its names there, so a run that stops leaves nothing visible
and the next one takes its files whole.  Which files a run takes is decided by
an anti-join on file names, so the driver never holds the file list.  One loader
writes at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.clean import clean, land
from lakemart.operators.records import latest_versions
from lakemart.sources import fs
from lakemart.sources.feed import FEED_SCHEMA, feed_frame
from lakemart.spec import MONEY_UNIT, ROLLUP_LABELS


def _pending_files(files: DataFrame, done: DataFrame | None, max_files: int | None) -> DataFrame:
    """Files not yet processed, earliest delivery first (ties by name), at most ``max_files``."""
    todo = files.select("SourceFile", "DeliveredAt")
    if done is not None:
        todo = todo.join(done.select("SourceFile"), "SourceFile", "left_anti")
    todo = todo.orderBy("DeliveredAt", "SourceFile")
    return todo.limit(max_files) if max_files else todo


def _store_batch(batch: DataFrame, path: str) -> tuple[int, str | None, str | None]:
    """Write the batch's file names; returns their number, the smallest and the largest, taken during the write."""
    seen = Observation("batch_files")
    name = F.col("SourceFile")
    observed = batch.observe(
        seen, F.count(F.lit(1)).alias("files"), F.min(name).alias("first"), F.max(name).alias("last")
    )
    observed.write.parquet(path)
    return int(seen.get["files"]), seen.get["first"], seen.get["last"]


def lines_of_files(feed: DataFrame, files: DataFrame, first: str | None, last: str | None) -> DataFrame:
    """Feed lines of the named files, whose names lie between ``first`` and ``last``.

    The bounds reach the scan, which skips row groups (or partitions) of other files.
    """
    lines = feed_frame(feed)
    named = lines.where(F.col("SourceFile").between(first, last)).join(files, "SourceFile", "left_semi")
    return named.select(*lines.columns)


class _Loader:
    """Takes delivered files in, each exactly once, and keeps what ``_prepare`` makes of their lines."""

    def __init__(self, spark: SparkSession, root: str, unit: str = MONEY_UNIT, rollup_labels=ROLLUP_LABELS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.unit = unit
        self.rollup_labels = tuple(rollup_labels)

    def _clean(self, lines: DataFrame) -> DataFrame:
        return clean(land(lines), self.unit, self.rollup_labels).select(*lines.columns)

    def _prepare(self, lines: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _table(self, name: str) -> DataFrame | None:
        """A table's rows; runs may differ in the columns they carry beyond the standard ones."""
        path = f"{self.root}/{name}"
        return self.spark.read.option("mergeSchema", True).parquet(path) if fs.data_files(self.spark, path) else None

    def _keep(self, run: str, rows: DataFrame, files: DataFrame) -> None:
        """Write a run's rows, then publish them with the names of their files."""
        rows.write.parquet(f"{self.root}/rows/run={run}")
        files.repartition(1).write.parquet(f"{self.root}/files/run={run}")

    def run(self, feed: DataFrame, files: DataFrame, max_files: int | None = None) -> int:
        """Take in up to ``max_files`` files not taken yet, in delivery order; returns how many there were."""
        run = f"r{uuid.uuid4().hex}"
        names = f"{self.root}/batches/{run}"
        count, first, last = _store_batch(
            _pending_files(files, self._table("files"), max_files).select("SourceFile"), names
        )
        if count:
            batch = self.spark.read.parquet(names)
            self._keep(run, self._prepare(lines_of_files(feed, batch, first, last)), batch)
        return count

    def _rows(self) -> DataFrame:
        """What all finished runs kept."""
        rows, files = self._table("rows"), self._table("files")
        if files is None:
            return self._prepare(self.spark.createDataFrame([], FEED_SCHEMA))
        return rows.join(files.select("run").distinct(), "run", "left_semi").drop("run")

    def copy_to(self, root: str) -> "_Loader":
        """Write everything to a new place as one run, for when many runs have left many small files."""
        copy = type(self)(self.spark, root, self.unit, self.rollup_labels)
        files = self._table("files")
        if files is not None:
            copy._keep(f"r{uuid.uuid4().hex}", self._merged(self._rows()), files.select("SourceFile"))
        return copy

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows


class IncrementalSilver(_Loader):
    """Silver built by appending the cleaned lines of newly delivered files, each file exactly once."""

    def _prepare(self, lines: DataFrame) -> DataFrame:
        return self._clean(lines)

    def read(self) -> DataFrame:
        """The silver rows of all loaded files; none before the first run."""
        return self._rows()


class RecordKeyedSilver(_Loader):
    """Silver keyed by RecordId: new records come in, restated ones are updated, failing ones are dropped.

    A run only writes the latest landed version of the records in its own files,
    failing ones included; reading picks the latest of those versions and cleans
    it.  So an older file taken in late never brings back a superseded version.
    """

    def _prepare(self, lines: DataFrame) -> DataFrame:
        return latest_versions(land(lines))

    _merged = staticmethod(latest_versions)

    def read(self) -> DataFrame:
        """The keyed silver table: the cleaned latest version of every record that passes."""
        return self._clean(latest_versions(self._rows()))
