"""Output path resolution for queries."""

from pyspark.sql import SparkSession

from packhouse.distributed.checkpoints import new_checkpoint_path
from packhouse.sources.folders import check_no_path_overlap
from packhouse.sources.tables import Tables


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output: str | None
) -> str:
    """Return ``output``, which must not overlap the input tables, or a new shared path if it is None."""
    if output is None:
        return new_checkpoint_path(spark, "output")
    check_no_path_overlap(spark, output, Tables(spark, data_dir).paths)
    return output
