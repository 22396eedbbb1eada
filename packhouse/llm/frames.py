"""DataFrame helpers shared by the corpus operators."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from packhouse.distributed.checkpoints import new_checkpoint_path

TextFunction = Callable[[list[bytes]], Mapping[str, ArrayLike]]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
# Bytes of text processed at a time, small enough for NumPy's temporary arrays to fit in the CPU cache.
_SLICE_BYTES = 256 << 10
# Size of the id Bloom filter in 64-bit words. The false positive rate is about 1 in 170 for two million ids,
# 1 in 6 for sixteen million, and close to 100% for hundreds of millions.
FILTER_WORDS = 1 << 20


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing columns of the same name and keeping all others."""
    tmp_col = f"_{uuid.uuid4().hex}"
    rows = rows.withColumn(tmp_col, struct)
    return rows.withColumns(
        {name: F.col(tmp_col)[name] for name in rows.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def filter_docs(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], flag_col: str
) -> DataFrame:
    """Return the unmodified documents for which ``annotate`` derives a true ``flag_col`` from ``doc_id`` and ``text``."""
    tmp_names = {
        name: f"_{uuid.uuid4().hex}"
        for name in docs.columns
        if name not in ("doc_id", "text")
    }
    renamed = docs.withColumnsRenamed(tmp_names)
    return (
        annotate(renamed).where(flag_col).select(*renamed.columns).toDF(*docs.columns)
    )


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def prepare_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and make this package importable by local workers."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(_ARROW_BATCH_BYTES))
    sc = spark.sparkContext
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parents[2])
    if sc.master.startswith("local") and import_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def map_texts(
    docs: DataFrame,
    text_col: str,
    compute: TextFunction,
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` returns for a list of complete UTF-8 texts. Only the text is sent to Python."""
    prepare_workers(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = map(compute, iter_text_slices(texts, slice_bytes))
        parts = [
            [pa.array(result[field.name], field.type) for field in fields]
            for result in results
        ]
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(part, fields=fields) for part in parts]
        )

    # Marked nondeterministic only to stop the optimiser from evaluating the UDF a second time inside a filter.
    udf = F.arrow_udf(compute_batch, result_type).asNondeterministic()
    return with_struct_fields(docs, udf(text_or_empty(text_col)))


def iter_text_slices(
    batch: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield complete texts in order, in lists of about ``slice_bytes`` bytes. The batch must not contain nulls."""
    texts = batch.cast(pa.large_binary()).to_pylist()
    start = n_bytes = 0
    for end, text in enumerate(texts, 1):
        n_bytes += len(text)
        if n_bytes >= slice_bytes or end == len(texts):
            yield texts[start:end]
            start, n_bytes = end, 0


def materialize_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows as Parquet to the checkpoint directory and read them back, so later scans can prune columns."""
    path = new_checkpoint_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def semi_join_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Return the documents whose id is in the single-column DataFrame ``ids``.

    The plan is the same for any number of ids: a bounded-size Bloom filter is broadcast, and only the documents that
    pass it are shuffled for an exact sort-merge join.
    """
    return _split_by_ids(docs, id_col, ids)[0]


def anti_join_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``ids``, the complement of `semi_join_ids`."""
    return _split_by_ids(docs, id_col, ids)[1]


def _split_by_ids(
    docs: DataFrame, id_col: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    key_col = f"_{uuid.uuid4().hex}"
    ids = ids.select(
        column(ids.columns[0]).cast(docs.schema[id_col].dataType).alias(key_col)
    )
    same_id = column(id_col) == F.col(key_col)
    unique_ids = ids.distinct().hint("merge")
    candidates, rejected = _split_by_bloom_filter(docs, id_col, ids)
    return candidates.join(unique_ids, same_id, "left_semi"), rejected.union(
        candidates.join(unique_ids, same_id, "left_anti")
    )


def _split_by_bloom_filter(
    docs: DataFrame, id_col: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches using a blocked Bloom filter of the ids."""
    key_col = ids.columns[0]
    word_col = f"_{uuid.uuid4().hex}"
    bits_col = f"_{uuid.uuid4().hex}"

    def hash_to_word(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(FILTER_WORDS))

    def hash_to_mask(value: Column) -> Column:
        positions = (
            F.shiftrightunsigned(F.xxhash64(value), shift).cast("int")
            for shift in (52, 58)
        )
        first_bit, second_bit = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in positions
        )
        return first_bit.bitwiseOR(second_bit)

    bloom = ids.groupBy(hash_to_word(F.col(key_col)).alias(word_col)).agg(
        F.bit_or(hash_to_mask(F.col(key_col))).alias(bits_col)
    )
    joined = docs.join(
        F.broadcast(bloom), hash_to_word(column(id_col)) == F.col(word_col), "left"
    )
    might_match = (
        F.col(bits_col)
        .bitwiseAND(hash_to_mask(column(id_col)))
        .eqNullSafe(hash_to_mask(column(id_col)))
    )
    return joined.where(might_match).drop(word_col, bits_col), joined.where(
        ~might_match
    ).drop(word_col, bits_col)
