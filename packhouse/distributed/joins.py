"""Joins that handle skewed keys and lookup tables of unknown size."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from packhouse.distributed.checkpoints import checkpoint

# Keys with more than ROWS_PER_SALT rows are salted, limited to the _MAX_HOT_KEYS most frequent.
ROWS_PER_SALT = 2_000
_MAX_HOT_KEYS = 10_000

# Partitioning column added by `shards.in_shards`. Never null.
SHARD_COL = "_shard"

_FIELD_BYTES = 8
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other.

    The null-safe comparison also protects against skew. It gives each side an exchange that is not shared
    with an adjacent aggregation, which adaptive query execution (AQE) needs to split a skewed partition.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    predicates = (
        f"`{key}` {'=' if key == SHARD_COL else '<=>'} `{alias}`"
        for key, alias in key_aliases.items()
    )
    join_condition = F.expr(" AND ".join(predicates))
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def keys_with_shard(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the keys plus `SHARD_COL` if present, so sharded rows can be grouped and joined without a shuffle."""
    return [*keys, SHARD_COL] if SHARD_COL in rows.columns else [*keys]


def colocated_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `null_safe_join` without shuffling sharded rows.

    An unsharded lookup table is broadcast if small, or else replicated to the shards that contain its keys.
    """
    if SHARD_COL in rows.columns and SHARD_COL not in lookup.columns:
        if fits_broadcast_threshold(lookup):
            return null_safe_join(rows, F.broadcast(lookup), keys, how)
        lookup = null_safe_join(
            rows.select(*keys, SHARD_COL).distinct(), lookup, keys
        ).repartition(SHARD_COL)
    return null_safe_join(rows, lookup, keys_with_shard(rows, keys), how)


def look_up(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], *, salt_by: str
) -> DataFrame:
    """Run an inner `null_safe_join`, broadcasting the lookup table if it is small and using `salted_join` otherwise.

    Intended for the most expensive joins. Sharded rows are already evenly distributed and are not shuffled.
    """
    if SHARD_COL in rows.columns:
        return colocated_join(rows, lookup, keys)
    if fits_broadcast_threshold(lookup):
        return null_safe_join(rows, F.broadcast(lookup), keys)
    return salted_join(rows, lookup, keys, salt_by=salt_by)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], *, salt_by: str
) -> DataFrame:
    """Run an inner sort-merge `null_safe_join`, salting hot keys to avoid skew.

    The salt is a hash of the ``salt_by`` column, so it is deterministic across retries. Only the lookup rows of
    hot keys are replicated. Hot keys are computed once, however often the result is evaluated.
    """
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = find_hot_keys(rows, keys)
    n_salts = F.least(F.coalesce("_n_salts", F.lit(1)), F.lit(max_salts))
    salted = null_safe_join(rows, hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated = null_safe_join(lookup, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return null_safe_join(salted, replicated.hint("merge"), [*keys, "_salt"]).drop(
        "_n_salts", "_salt"
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys and their salt counts (``_n_salts``), checkpointed and with a broadcast hint."""
    n_rows = F.col("count")
    hot_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(n_rows > ROWS_PER_SALT)
        .orderBy(n_rows.desc(), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    return F.broadcast(
        checkpoint(
            hot_keys.select(*keys, F.ceil(n_rows / ROWS_PER_SALT).alias("_n_salts"))
        )
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits the broadcast threshold, or a sort-merge hint otherwise."""
    return df.hint("broadcast" if fits_broadcast_threshold(df) else "merge")


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Whether the table's rows fit the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark estimates a table of lists from its compressed file, which is far too low. Measuring reads
    the table, so a costly one should be checkpointed first.
    """
    row_size_sql = " + ".join(
        _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[
        0
    ] <= _get_broadcast_threshold(df.sparkSession)


def _size_in_bytes_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, StringType):
        return f"{_FIELD_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _size_in_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({expr}, 0L, (size, item) -> size + {_size_in_bytes_sql('item', kind.elementType)}), 0)"
    return str(_FIELD_BYTES)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** _SIZE_UNITS.index(unit)
