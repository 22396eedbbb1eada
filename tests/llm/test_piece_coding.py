"""Tests for SentencePiece encoding and decoding: parity with the sentencepiece library on full texts."""

import os
import random
import struct
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from packhouse.llm import piece_coding, queries
from packhouse.llm.frames import literal_table
from packhouse.llm.piece_coding import decode_pieces, encode_pieces
from packhouse.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    documents,
    generate_text,
    read_table_rows,
)


def encode_length_delimited_field(field_number, payload):
    size, varint_prefix = len(payload), b""
    while size > 0x7F:
        varint_prefix = varint_prefix + bytes([size & 0x7F | 0x80])
        size = size >> 7
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def make_unigram_model(*, byte_fallback, normalizer, more_pieces=()):
    """Build a serialized unigram model protobuf with synthetic scores."""
    rng = random.Random(3)
    parts = sorted({*SYLLABLES["ka"], *"abcdefghijklmnopqrstuvwxyz<>/014"})
    texts = [SPACE_MARKER, *parts, *(SPACE_MARKER + part for part in parts)]
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
        *more_pieces,
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -rng.uniform(3, 9), PieceType.NORMAL) for text in texts]
    entries = (
        encode_length_delimited_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = b"\x98\x02" + bytes([byte_fallback])
    return (
        b"".join(encode_length_delimited_field(1, entry) for entry in entries)
        + encode_length_delimited_field(2, trainer_spec)
        + encode_length_delimited_field(3, normalizer)
    )


def generate_texts(n_texts):
    rng = random.Random(5)
    parts = [
        " ",
        " ",
        " " * 7,
        " " * 19,
        "\n",
        "\t",
        SPACE_MARKER,
        "the",
        "ka",
        "aaa",
        "ＡＢ",
        "ﬁ",
        "é",
        "😀",
        "語",
        "==",
        "7",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(n_texts)]


def assert_matches_sentencepiece(spark, model_path, texts):
    reference = SentencePieceProcessor(model_file=model_path)
    for row in decode_pieces(
        encode_pieces(documents(spark, texts), model_path), model_path
    ).collect():
        assert row.ids == reference.encode(row.text or ""), repr(row.text)
        assert (row.n_tokens, row.n_byte_tokens) == (
            len(row.ids),
            sum(map(reference.is_byte, row.ids)),
        )
        assert row.parity and row.decoded == reference.decode(row.ids)


def test_bpe_model_matches_sentencepiece_on_edge_case_texts(spark, piece_model_path):
    assert_matches_sentencepiece(
        spark, piece_model_path, [*EDGE_CASE_TEXTS, *generate_texts(3_000)]
    )


@pytest.mark.parametrize(
    ("byte_fallback", "rule"), [(True, "nmt_nfkc"), (False, "trimmed"), (True, "bare")]
)
def test_unigram_models_match_sentencepiece_on_edge_case_texts(
    spark, tmp_path, byte_fallback, rule
):
    normalizer_specs = {"trimmed": b"", "bare": b"\x18\x00\x20\x00"}
    if rule not in normalizer_specs:
        character_map = SentencePieceNormalizer(
            rule_name=rule
        ).serialized_normalizer_spec()
        normalizer_specs[rule] = character_map + b"\x18\x01\x20\x01\x28\x01"
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        make_unigram_model(
            byte_fallback=byte_fallback, normalizer=normalizer_specs[rule]
        )
    )
    assert_matches_sentencepiece(
        spark,
        str(model_path),
        [*EDGE_CASE_TEXTS[:-3], generate_text(1, 300), *generate_texts(1_000)],
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, piece_model_path):
    rng = random.Random(1)
    reference = SentencePieceProcessor(model_file=piece_model_path)
    id_lists = [
        rng.choices([*range(300), *[0, 1, 2, 28705] * 30], k=rng.randint(0, 8))
        for _ in range(2_000)
    ]
    df = literal_table(
        spark,
        [{"ids": ids} for ids in [*id_lists, None, [None, -5, 10**6]]],
        "ids array<int>",
    )
    decoded = [row.decoded for row in decode_pieces(df, piece_model_path).collect()]
    assert decoded == [
        *(reference.decode(ids) for ids in id_lists),
        None,
        reference.decode([0, 0, 0]),
    ]


def test_query_round_trips_every_document(spark, small_tables, piece_model_path):
    reference = SentencePieceProcessor(model_file=piece_model_path)
    encoded = index_by_id(queries.sentencepiece_ids(spark, small_tables))
    for doc in read_table_rows(small_tables, "documents"):
        row = encoded[doc["doc_id"]]
        assert (
            row.ids == reference.encode(doc["text"]) and row.parity and row.round_trip
        )


def test_handles_duplicate_rows_column_collisions_and_empty_input(
    spark, piece_model_path
):
    docs = documents(spark, ["a b"] * 3, [1, 1, None]).withColumns(
        {"ids": F.lit("x"), "decoded": F.lit(0)}
    )
    for df, expected in ((docs, ["a b"] * 3), (docs.limit(0), [])):
        result = decode_pieces(encode_pieces(df, piece_model_path), piece_model_path)
        assert [row.decoded for row in result.collect()] == expected


def test_rejects_invalid_or_unsupported_model_files(tokenizer_path):
    user_defined_proto = make_unigram_model(
        byte_fallback=False,
        normalizer=b"",
        more_pieces=[("<x>", 0, PieceType.USER_DEFINED)],
    )
    for proto in (b"", b"\xff", Path(tokenizer_path).read_bytes(), user_defined_proto):
        with pytest.raises(ValueError):
            PieceModel.parse(proto)


def test_literal_space_marker_is_reported_as_round_trip_failure(
    spark, piece_model_path
):
    docs = documents(spark, [None, " two  spaces ", f"a{SPACE_MARKER}b"])
    encoded = encode_pieces(docs, piece_model_path, round_trip=True)
    assert [row.round_trip for row in encoded.collect()] == [True, True, False]


def test_encoder_uses_one_thread_per_task_cpu_and_matches_sentencepiece(
    piece_model_path, monkeypatch
):
    monkeypatch.setattr(TaskContext, "get", lambda: SimpleNamespace(cpus=lambda: 3))
    monkeypatch.setenv("RAYON_NUM_THREADS", "1")
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "false")
    texts = generate_texts(3_000)
    encoded = piece_coding._Encoder(Path(piece_model_path).read_bytes()).encode(
        [text.encode() for text in texts]
    )
    assert (os.environ["RAYON_NUM_THREADS"], os.environ["TOKENIZERS_PARALLELISM"]) == (
        "3",
        "true",
    )
    assert [ids.tolist() for ids in encoded["ids"]] == SentencePieceProcessor(
        model_file=piece_model_path
    ).encode(texts)
