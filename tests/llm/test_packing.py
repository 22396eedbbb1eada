"""Tests for sequence packing: every token is placed exactly once and padding is minimized."""

import itertools
import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from packhouse.llm import queries
from packhouse.llm.bin_slack import best_fit_subset, plan_windows
from packhouse.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

LENGTH_COUNTS_STRATEGY = st.dictionaries(
    st.integers(1, 30), st.integers(1, 6), max_size=5
)


def assert_contiguous(chunks, capacity):
    """Assert that sequence IDs and chunk offsets are contiguous from 0, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@given(LENGTH_COUNTS_STRATEGY, st.integers(0, 70))
def test_best_fit_subset_minimizes_slack(length_counts, capacity):
    candidates = itertools.product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    subset = best_fit_subset(sorted(length_counts), length_counts, capacity)
    assert subset <= Counter(length_counts)
    assert sum(subset.elements()) == max(
        size for size in map(sum, candidates) if size <= capacity
    )


@given(LENGTH_COUNTS_STRATEGY, st.sampled_from([1, 10**9]))
def test_plan_uses_every_chunk_once_and_has_bounded_size(length_counts, factor):
    length_counts = {length: count * factor for length, count in length_counts.items()}
    plan = list(plan_windows(length_counts, 30))
    used_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 30
        used_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == length_counts and len(plan) <= 6 * len(length_counts)


@pytest.mark.parametrize("by_word", [False, True])
def test_documents_round_trip_through_packed_sequences(
    spark_at_scale, tokenizer_path, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(100)),
        *["one frequent length"] * 200,
    ]
    chunks = chunk_documents(
        documents(spark_at_scale, texts),
        tokenizer_path,
        end_id=2,
        capacity=96,
        by_word=by_word,
    )
    packed = pack_chunks(chunks, capacity=96)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, pad_id=0, capacity=96).collect()
    }
    packed_rows = packed.orderBy("start").collect()
    ids_by_doc = defaultdict(list)
    for chunk in packed_rows:
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        ids_by_doc[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in enumerate(texts):
        assert ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
    lengths = assert_contiguous(packed_rows, 96)
    assert len(lengths) <= math.ceil(sum(lengths) / 96) + 1


@pytest.mark.parametrize(("text", "size"), [("a b c", 4), ("a b c d", 16)])
def test_pads_sequence_unless_length_is_power_of_two(spark, tokenizer_path, text, size):
    packed = pack_chunks(
        chunk_documents(
            documents(spark, [text]), tokenizer_path, end_id=2, capacity=16
        ),
        capacity=16,
    )
    sequence = assemble_sequences(packed, pad_id=513, capacity=16).first()
    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    assert ids[sequence.n_tokens - 1 :] == [2] + [513] * (size - sequence.n_tokens)


def test_query_covers_every_token_once_with_minimal_padding(
    spark, small_tables, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    docs = read_table_rows(small_tables, "documents")
    ids_by_doc = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        for doc in docs
    }
    chunks = queries.packed_documents(spark, small_tables).orderBy("start").collect()
    token_counts = Counter()
    for chunk in chunks:
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start : chunk.start + chunk.length], "<u4")
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert len(assert_contiguous(chunks, 4_096)) == math.ceil(
        token_counts.total() / 4_096
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions_regardless_of_partitioning(
    spark, tokenizer_path
):
    docs = documents(
        spark, ["a b", "a b", "c d", "e f", None], [1, 1, None, None, 2]
    ).withColumn("ids", F.lit(0))
    chunks = chunk_documents(docs, tokenizer_path, end_id=2, capacity=7)
    chunks = chunks.withColumns(
        {"offset": F.lit("x"), "rank": F.lit("mine"), "salt": F.lit(None).cast("int")}
    )
    baseline, repartitioned = (
        pack_chunks(df, capacity=7).collect() for df in (chunks, chunks.repartition(3))
    )
    assert Counter(baseline) == Counter(repartitioned) and {
        chunk.rank for chunk in baseline
    } == {"mine"}
    assert sorted(assert_contiguous(baseline, 7)) == [6, 7]


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    packed = pack_chunks(
        chunk_documents(documents(spark, []), tokenizer_path, end_id=2)
    )
    assert assemble_sequences(packed, pad_id=0).isEmpty()


def test_rejects_oversized_chunks_and_incompatible_tokenizer(spark, tokenizer_path):
    docs = documents(spark, ["a b c d"])
    with pytest.raises(ValueError, match="length from 1 to 2"):
        pack_chunks(chunk_documents(docs, tokenizer_path, end_id=2), capacity=2)
    with pytest.raises(ValueError, match="white space"):
        chunk_documents(
            docs,
            str(Path(tokenizer_path).with_name("byte_bpe_50k.json")),
            end_id=2,
            by_word=True,
        )
