"""Per-line document frequencies, stored as levels of sorted runs of line hashes and updated batch by batch.

A run is a Parquet table bucketed and sorted by hash, so it can be sort-merge joined to a batch without being shuffled.
A batch adds only the hashes that are not already frequent in any run. Once a level has enough runs, they are compacted
into one run at the next level, so each hash is rewritten a logarithmic number of times. The layout is the tiered
variant of O'Neil et al., "The Log-Structured Merge-Tree" (1996).
"""

import functools
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.sources.folders import VersionedFolder

# Line hashes are 128 bits, so no collisions are expected even across a trillion lines.
LINE_HASH_COLUMNS = ("high", "low")

_RUN_SCHEMA = "high long, low long, n_docs long"


class Run(NamedTuple):
    """Metadata for a sorted run: its level, last included batch, threshold and bucket count at write time, and path."""

    level: int
    last_batch: int
    min_docs: int
    n_buckets: int
    path: str


@dataclass(frozen=True)
class LineRuns:
    """A folder of sorted runs that tracks frequent lines: those found in at least ``min_docs`` documents.

    A level is compacted once it has ``fan_in`` runs. All state is in the folder, so a later application can resume from
    it. A run is visible only once fully written. Superseded runs are never read again, but stay on disk until
    `discard_merged` is called.
    """

    spark: SparkSession
    folder: str
    min_docs: int = 10
    fan_in: int = 4

    def __post_init__(self) -> None:
        if self.min_docs < 1 or self.fan_in < 2:
            raise ValueError("min_docs must be at least 1, and fan_in at least 2")

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first. A compacted run supersedes the lower-level runs before it."""
        active_runs = []
        for version in VersionedFolder(self.spark, self.folder).versions():
            run = Run(*map(int, re.findall(r"\d+", version.load)), version.path)
            if run.min_docs < self.min_docs:
                raise ValueError(
                    f"{self.folder} stopped counting its lines at {run.min_docs} documents"
                )
            active_runs = [
                earlier for earlier in active_runs if earlier.level >= run.level
            ] + [run]
        return active_runs

    def add_batch(self, hashes: DataFrame, batch_no: int) -> None:
        """Add the counts for a batch with one row per document and distinct line hash (`LINE_HASH_COLUMNS`).

        Batch numbers increase from 0. A batch that was already added is skipped, so replays are idempotent.
        """
        runs = self.runs()
        if not runs or batch_no > runs[-1].last_batch:
            n_buckets = (
                runs[0].n_buckets
                if runs
                else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
            counts = (
                hashes.groupBy(*LINE_HASH_COLUMNS)
                .agg(F.count("*").alias("n_docs"))
                .repartition(n_buckets, *LINE_HASH_COLUMNS)
            )
            self._write(self.without_settled(counts), 0, batch_no, n_buckets)
        self._compact()

    def without_settled(self, counts: DataFrame) -> DataFrame:
        """Drop rows whose hash is already frequent in any single run, using one sort-merge anti-join per run."""
        for run in self.runs():
            counts = counts.join(
                self._only_frequent(self._read(run)).hint("merge"),
                list(LINE_HASH_COLUMNS),
                "left_anti",
            )
        return counts

    def frequent_hashes(self) -> DataFrame:
        """Return the line hashes (`LINE_HASH_COLUMNS`) found in at least ``min_docs`` documents across all batches."""
        if runs := self.runs():
            return self._only_frequent(self._merged(runs))
        return self.spark.range(0).select(
            *(F.col("id").alias(hash_col) for hash_col in LINE_HASH_COLUMNS)
        )

    def frequent_among(self, hashes: DataFrame) -> DataFrame:
        """Return the `frequent_hashes` that appear in ``hashes``, which may contain duplicates.

        Only the input hashes are shuffled, and only once. Counts are accumulated with one sort-merge join per run.
        """
        counts = (
            hashes.select(*LINE_HASH_COLUMNS).distinct().withColumn("n_docs", F.lit(0))
        )
        if runs := self.runs():
            counts = counts.repartition(runs[0].n_buckets, *LINE_HASH_COLUMNS)
        for run in runs:
            run_counts = (
                self._read(run).withColumnRenamed("n_docs", "in_run").hint("merge")
            )
            running_total = (F.col("n_docs") + F.coalesce("in_run", F.lit(0))).alias(
                "n_docs"
            )
            counts = counts.join(run_counts, list(LINE_HASH_COLUMNS), "left").select(
                *LINE_HASH_COLUMNS, running_total
            )
        return self._only_frequent(counts)

    def discard_merged(self) -> list[str]:
        """Delete the superseded and incomplete runs written by this application.

        Returns the paths of any such runs left by earlier applications. DataFrames built from the runs before the
        latest compaction can no longer be evaluated afterwards.
        """
        folder = VersionedFolder(self.spark, self.folder)
        active_paths = {run.path for run in self.runs()}
        return folder.discard_except(
            version for version in folder.versions() if version.path in active_paths
        )

    def _only_frequent(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("n_docs") >= self.min_docs).select(
            *LINE_HASH_COLUMNS
        )

    def _compact(self) -> None:
        while True:
            runs = self.runs()
            latest_run = runs[-1]
            lowest_level_runs = [run for run in runs if run.level == latest_run.level]
            if len(lowest_level_runs) < self.fan_in:
                return
            merged = self._merged(lowest_level_runs).repartition(
                latest_run.n_buckets, *LINE_HASH_COLUMNS
            )
            self._write(
                merged,
                latest_run.level + 1,
                latest_run.last_batch,
                latest_run.n_buckets,
            )

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        # The projection also works around Spark 4.1, which wrongly treats a columnar union of bare bucketed scans as
        # bucketed and would then aggregate each run separately.
        capped_count = F.least("n_docs", F.lit(self.min_docs)).alias("n_docs")
        unioned = functools.reduce(
            DataFrame.union,
            (self._read(run).select(*LINE_HASH_COLUMNS, capped_count) for run in runs),
        )
        return unioned.groupBy(*LINE_HASH_COLUMNS).agg(F.sum("n_docs").alias("n_docs"))

    def _write(
        self, counts: DataFrame, level: int, last_batch: int, n_buckets: int
    ) -> None:
        name = f"level{level}-batch{last_batch}-min{self.min_docs}-buckets{n_buckets}"
        path = VersionedFolder(self.spark, self.folder).next_path(name)
        with self._table_name() as table:
            counts.write.bucketBy(n_buckets, *LINE_HASH_COLUMNS).sortBy(
                *LINE_HASH_COLUMNS
            ).saveAsTable(table, "parquet", path=path)

    def _read(self, run: Run) -> DataFrame:
        columns = ", ".join(LINE_HASH_COLUMNS)
        location = re.sub(r"['\\]", r"\\\g<0>", run.path)
        bucket_spec = f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {run.n_buckets} BUCKETS"
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. Dropping an external table does not delete its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
