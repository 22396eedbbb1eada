"""Pack documents into fixed-length training sequences with minimal padding.

`chunk_documents` tokenises documents and splits only those longer than a sequence. `pack_chunks` builds a bin-packing
plan from the chunk length histogram, which has one row per possible length regardless of corpus size, and assigns
each chunk to a planned slot. `assemble_sequences` concatenates the token ids of each sequence.
"""

import functools
import math
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from packhouse.llm.bin_slack import plan_windows
from packhouse.llm.frames import column, literal_table, map_texts, materialize_parquet
from packhouse.llm.segment_cache import (
    TEXT_BYTES_PER_BATCH,
    SegmentCache,
    configure_tokenizer_threads,
)

MAX_SEQUENCE_LENGTH = 4_096

_BYTES_PER_TOKEN_ID = 4
_PUNCTUATION_AFTER_LETTER = re.compile(rb"[,.](?<=[A-Za-z].)")
_WHITESPACE_PROBE_TEXT = " One  word,\tthen\nanother. It's 42\r\n"


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Each chunk has its document id, token offset ``start``, ``length``, the document's token count ``doc_tokens``, and
    ``ids`` as little-endian 32-bit integers. If the tokenizer drops whitespace and splits on it and before punctuation,
    ``by_word`` produces the same ids several times faster by encoding each distinct word once.

    Null or empty text yields only ``end_id``. Duplicate rows and rows with a null id are chunked like any other.
    Other columns are ignored, and empty input yields no chunks.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _ignores_whitespace(Tokenizer.from_str(definition)):
        raise ValueError(
            "white space matters to this tokenizer, so it cannot be used word by word"
        )
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    eos_bytes = end_id.to_bytes(_BYTES_PER_TOKEN_ID, "little")
    stride = capacity * _BYTES_PER_TOKEN_ID

    def chunk_batch(texts: list[bytes]) -> dict:
        encoded = [
            ids + eos_bytes for ids in _get_encoder(definition_bc.value, by_word)(texts)
        ]
        return {
            "doc_tokens": [len(ids) // _BYTES_PER_TOKEN_ID for ids in encoded],
            "pieces": [
                [ids[pos : pos + stride] for pos in range(0, len(ids), stride)]
                for ids in encoded
            ],
        }

    texts_df = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    encoded_df = map_texts(
        texts_df,
        "text",
        chunk_batch,
        "doc_tokens long, pieces array<binary>",
        TEXT_BYTES_PER_BATCH,
    )
    return encoded_df.select(
        "id", "doc_tokens", F.posexplode("pieces").alias("number", "ids")
    ).select(
        F.col("id").alias(id_col),
        (F.col("number").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / _BYTES_PER_TOKEN_ID).cast("long").alias("length"),
        "doc_tokens",
        "ids",
    )


def pack_chunks(
    chunks: DataFrame, *, capacity: int = MAX_SEQUENCE_LENGTH, id_col: str = "doc_id"
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Chunks need an id, a ``start`` and a ``length`` from 1 to ``capacity``; an invalid length raises ValueError.
    Equal-length chunks are assigned by the hash of id and start, so the result is independent of input partitioning.
    Duplicate rows each get their own slot. Other columns are preserved unless an output column has the same name.
    """
    spark = chunks.sparkSession
    input_df = chunks.drop("sequence_id", "offset")
    key_hash = F.xxhash64(column(id_col), "start")
    df = materialize_parquet(
        input_df.select("length", key_hash.alias("draw"), F.struct("*").alias("piece")),
        "pieces",
    )
    histogram = dict(df.groupBy("length").count().limit(capacity + 1).collect())
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    rank = F.col("rank")
    first_rank = F.col("first_rank")
    assigned_df = (
        _rank_within_length(df, histogram)
        .join(F.broadcast(_plan_placements(spark, histogram, capacity)), "length")
        .filter((first_rank <= rank) & (rank < F.col("end_rank")))
    )
    return assigned_df.select(
        "piece.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed_df: DataFrame, *, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``ids`` in the chunk binary format, chunk ``offsets`` and ``n_tokens``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which already fits a smaller batch.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    n_padding = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(_BYTES_PER_TOKEN_ID, "little").hex()), n_padding)
    )
    ids = F.concat(
        F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    return sequences_df.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
        "n_tokens",
    )


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based rank within each length, salting skewed lengths into buckets of about a quarter partition."""
    spark = df.sparkSession
    bucket_size = max(
        1.0,
        sum(histogram.values())
        / (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    salt_counts = [
        (length, math.ceil(count / bucket_size)) for length, count in histogram.items()
    ]
    salted_df = df.join(
        F.broadcast(_create_long_df(spark, salt_counts, "length", "n_salts")), "length"
    )
    salted_df = salted_df.withColumn("salt", F.pmod("draw", "n_salts"))
    # There is at most one salt bucket per length, plus four per partition.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("earlier"))
    )
    # Sort keys are shuffled along with the chunk, so break ties on a hash to avoid shuffling its token ids twice.
    content_hash = F.xxhash64(F.col("piece").cast("string"))
    row_num = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("draw", content_hash)
    )
    return salted_df.join(F.broadcast(offsets_df), ["length", "salt"]).withColumn(
        "rank", F.col("earlier") + row_num - 1
    )


def _plan_placements(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return the chunk rank range and starting sequence and offset for each length in each packing pattern."""
    slots = []
    next_rank = dict.fromkeys(histogram, 0)
    n_sequences = 0
    for pattern, repeats in plan_windows(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    n_sequences,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        n_sequences += repeats
    cols = (
        "length",
        "first_rank",
        "end_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    )
    return _create_long_df(spark, slots, *cols)


def _create_long_df(
    spark: SparkSession, rows: list[tuple[int, ...]], *cols: str
) -> DataFrame:
    return literal_table(
        spark,
        [dict(zip(cols, row)) for row in rows],
        ", ".join(f"{name} long" for name in cols),
    )


def _split_words(texts: list[bytes]) -> pa.ListArray:
    """Split texts on whitespace, and before a comma or period that follows a letter to reduce distinct words."""
    spaced = pa.array(
        [_PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", text) for text in texts], pa.binary()
    )
    return pc.ascii_split_whitespace(spaced.view(pa.string()))


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    words = _split_words([_WHITESPACE_PROBE_TEXT.encode()]).flatten().to_pylist()
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [_WHITESPACE_PROBE_TEXT, *words], add_special_tokens=False
    )
    return text_encoding.ids == [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]


@functools.lru_cache(maxsize=1)
def _get_encoder(
    definition: str, by_word: bool
) -> Callable[[list[bytes]], list[bytes]]:
    """Return the encoder, cached per Python worker so that it and its word cache are reused across tasks."""
    configure_tokenizer_threads()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_segments(segments: list[str]) -> Iterator[bytes]:
        for encoding in tokenizer.encode_batch_fast(segments, add_special_tokens=False):
            yield array("I", encoding.ids).tobytes()

    if not by_word:
        return lambda texts: list(
            encode_segments([text.decode(errors="replace") for text in texts])
        )
    cache = SegmentCache(encode_segments)
    return lambda texts: cache.encode(_split_words(texts))
