"""Read the files referenced by a table through Spark's file systems, without listing their folders.

Spark's readers hold all input paths on the driver. To scale to any number of files, they are read in batches,
and each batch is materialized before the next one starts.
"""

import posixpath
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from packhouse.distributed.checkpoints import new_checkpoint_path
from packhouse.distributed.partitions import split_into_batches
from packhouse.distributed.sessions import clone_session
from packhouse.sources import folders

# Approximate number of files that one job reads or writes. Bounds driver memory use and broadcast size.
FILES_AT_ONCE = 50_000

_SCHEME_AND_HOST_PATTERN = r"\A[^/]*:(?://[^/]*)?"


def split_into_file_batches(entries: DataFrame, key: str) -> list[DataFrame]:
    """Split the entries (one row per file) into materialized batches of about `FILES_AT_ONCE` rows."""
    return split_into_batches(entries, key, FILES_AT_ONCE)


def build_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session with settings that let each task list and read hundreds of small files.

    By default Spark starts one listing task per path, up to 10,000, and one read task per 32 files.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2
        * spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": "256k",
    }
    return clone_session(spark, settings)


def read_files(
    entries: DataFrame, root: str, key: str, *, skip_lost: bool = False
) -> DataFrame:
    """Add a ``content`` column with the first ``n_bytes`` of the file at each entry's ``path`` under ``root``.

    Paths and keys must be unique. Entries with null or zero ``n_bytes`` need no file. A missing or unreadable file
    raises an error, or is dropped if ``skip_lost`` is set. The result is materialized, so each file is read only once.
    """
    spark, empty_content, n_expected = (
        entries.sparkSession,
        F.when(F.col("n_bytes") == 0, b""),
        0,
    )

    def add_content(batch: DataFrame) -> DataFrame:
        nonlocal n_expected
        paths = batch.filter("n_bytes > 0").select("path").toArrow()["path"].to_pylist()
        paths = [
            path
            for path in paths
            if not skip_lost or folders.exists(spark, f"{root}/{path}")
        ]
        n_expected += len(paths)
        empty_entries = batch.filter("n_bytes IS NULL OR n_bytes = 0").withColumn(
            "content", empty_content
        )
        return (
            _read_file_batch(paths, batch, root, skip_lost).unionByName(empty_entries)
            if paths
            else empty_entries
        )

    schema = entries.withColumn("content", empty_content).schema
    files = materialize_sequentially(
        spark, map(add_content, split_into_file_batches(entries, key)), schema
    )
    if (
        not skip_lost
        and n_expected
        and (n_read := files.filter("n_bytes > 0").count()) != n_expected
    ):
        raise OSError(
            f"only {n_read} of {n_expected} files below {root} still have any content"
        )
    return files


def materialize_sequentially(
    spark: SparkSession, frames: Iterable[DataFrame], schema: StructType
) -> DataFrame:
    """Union the DataFrames by writing each to a shared checkpoint folder before the next one is built."""
    checkpoint_path = new_checkpoint_path(spark, "files")
    n_written = 0
    for df in frames:
        df.write.mode("append").parquet(checkpoint_path)
        n_written += 1
    if n_written:
        return spark.read.schema(schema).parquet(checkpoint_path)
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def _read_file_batch(
    paths: list[str], batch: DataFrame, root: str, skip_lost: bool
) -> DataFrame:
    spark = batch.sparkSession
    root, temp_dir = (
        folders.qualify_path(spark, folder)
        for folder in (root, new_checkpoint_path(spark, "visible"))
    )
    sources = [f"{root}{path}" for path in paths]
    for index, source in enumerate(sources):
        # Spark's readers skip hidden files even when given their exact paths, so read a renamed copy.
        if posixpath.basename(source).startswith(("_", ".")):
            sources[index] = f"{temp_dir}{index}"
            folders.copy_file(spark, source, sources[index])

    join_key = F.regexp_replace("source", _SCHEME_AND_HOST_PATTERN, "").alias("_place")
    path_map = spark.createDataFrame(
        pa.table({"path": paths, "source": sources})
    ).select("path", join_key)
    reader = (
        build_small_files_session(spark)
        .read.format("binaryFile")
        .option("ignoreCorruptFiles", skip_lost)
    )
    files = reader.load(escape_glob_paths(sources)).withColumnRenamed("path", "source")
    contents = (
        files.select(join_key, "content")
        .join(F.broadcast(path_map), "_place")
        .join(F.broadcast(batch), "path")
    )
    return contents.select(
        *batch.columns,
        F.substring("content", 1, F.col("n_bytes").cast("int")).alias("content"),
    )
