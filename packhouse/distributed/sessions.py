"""Per-step Spark config overrides, isolated from the caller's session and from concurrent jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Create a session on the same SparkContext, copying the current config and applying ``overrides``."""
    session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - session.conf.getAll.items()),
        *overrides.items(),
    ]:
        session.conf.set(key, value)
    return session


def moved_to(session: SparkSession, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by name in ``session``, so they run with its config. Missing columns are filled with null."""
    # A union inherits the session of its first DataFrame.
    union_df = session.range(0).select().limit(0)
    for df in dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df
