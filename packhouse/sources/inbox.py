"""A staging folder that receives a table's rows incrementally in batches, each row exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from packhouse.distributed.partitions import assign_batch
from packhouse.distributed.sessions import moved_to, clone_session
from packhouse.sources.folders import VersionedFolder, glob_paths


@dataclass(frozen=True)
class Inbox:
    """A staging folder for backfills. Reruns ingest only new rows, regardless of how earlier rows were batched."""

    spark: SparkSession
    path: str

    def deliver(self, df: DataFrame, id_column: str, n_batches: int) -> int:
        """Append the rows whose id is not yet in the inbox, and return the number of files written.

        With no new rows, one empty file is written so that a stream still triggers and rechecks its pending rows.
        """
        reader = self.spark.read.schema(df.schema).option("recursiveFileLookup", True)
        new_df = df
        if self.batches():
            new_df = df.join(
                reader.parquet(self.path).select(id_column), id_column, "left_anti"
            )
        load_path = VersionedFolder(self.spark, self.path).next_path()
        # Keep one file writer open per batch to avoid sorting the rows.
        new_df = moved_to(
            clone_session(
                self.spark, {"spark.sql.maxConcurrentOutputFileWriters": n_batches + 1}
            ),
            new_df,
        )
        new_df.withColumn(
            "batch", assign_batch(id_column, n_batches)
        ).write.partitionBy("batch").parquet(load_path)
        if not glob_paths(self.spark, f"{load_path}/batch=*"):
            df.limit(0).write.parquet(f"{load_path}/batch=0")
        return len(reader.parquet(load_path).inputFiles())

    def batches(self) -> dict[str, str]:
        """Return the folder of each existing batch, keyed by a name that is unique across deliveries."""
        folders = glob_paths(self.spark, f"{self.path}/version=*/load=*/batch=*")
        return {
            "-".join(folder.split("/")[-3::2]).replace("=", "-"): folder
            for folder in folders
        }
