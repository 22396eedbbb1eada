"""SentencePiece encoding and decoding. Encoding uses the tokenizers library and is validated against sentencepiece."""

import functools
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from packhouse.llm.frames import column, map_texts, prepare_workers
from packhouse.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from packhouse.llm.segment_cache import (
    TEXT_BYTES_PER_BATCH,
    SegmentCache,
    configure_tokenizer_threads,
)

# Matches the first space after a word, unless it ends the text. The next segment's dummy prefix replaces it.
_WORD_END = re.compile(rb" (?<=[^ ] )(?<!%b )(?!\Z)" % SPACE_MARKER.encode())
# Appended to a segment's token ids when the two libraries encode it differently.
_MISMATCH_SENTINEL = -1
_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    text_col: str = "text",
    round_trip: bool = False
) -> DataFrame:
    """Encode each full text, adding ``ids``, ``n_tokens``, the byte-fallback count ``n_byte_tokens`` and ``parity``.

    If the model allows it, text is split at word boundaries and each distinct segment is encoded once, in batches on
    ``spark.task.cpus`` threads. Each segment is also encoded with the sentencepiece library, and ``parity`` is true if
    the results match for the whole text. With ``round_trip``, the ids are decoded in the same pass and a ``round_trip``
    column flags whether the result equals the input. No BOS or EOS token is added, and no shuffle is needed.

    Null or empty text yields no ids. Rows are encoded independently, so duplicates are retained with identical results
    and empty input yields empty output. Other columns are preserved unless an output column has the same name.
    """
    proto_bc = _broadcast_model(docs.sparkSession, model_path)

    def encode_batch(texts: list[bytes]) -> dict:
        columns = _get_encoder(proto_bc.value).encode(texts)
        if round_trip:
            decoded = _get_decoder(proto_bc.value).decode(
                pa.array(columns["ids"], pa.list_(pa.int32()))
            )
            columns["round_trip"] = [
                restored.encode() == text
                for restored, text in zip(decoded.to_pylist(), texts)
            ]
        return columns

    schema = (
        "ids array<int>, n_tokens long, n_byte_tokens long, parity boolean"
        + ", round_trip boolean" * round_trip
    )
    return map_texts(docs, text_col, encode_batch, schema, TEXT_BYTES_PER_BATCH)


def decode_pieces(
    df: DataFrame, model_path: str, *, ids_col: str = "ids", text_col: str = "decoded"
) -> DataFrame:
    """Decode each array of token ids into ``text_col``, overwriting that column if it exists.

    Control ids produce no text, and each fallback byte that is invalid UTF-8 becomes U+FFFD. Null and out-of-vocabulary
    ids decode as the unknown piece. A null array yields null, and an empty array yields an empty string.
    """
    prepare_workers(df.sparkSession)
    proto_bc = _broadcast_model(df.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_decoder(proto_bc.value).decode(id_lists)

    return df.withColumn(text_col, decode(column(ids_col)))


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    """Validate the model file and broadcast it to the executors."""
    proto = Path(model_path).read_bytes()
    PieceModel.parse(proto)
    return spark.sparkContext.broadcast(proto)


class _Encoder:
    def __init__(self, proto: bytes) -> None:
        configure_tokenizer_threads()
        model = PieceModel.parse(proto)
        self._tokenizer = model.tokenizer()
        self._second_opinion = SentencePieceProcessor(model_proto=proto)
        self._by_word = model.words_are_independent
        self._is_byte = np.array(
            [piece.kind == PieceType.BYTE for piece in model.pieces]
        )
        self._cache = SegmentCache(self._encode_segments)

    def encode(self, texts: list[bytes]) -> dict:
        segments = pa.array(
            [_WORD_END.split(text) if self._by_word else [text] for text in texts]
        )
        ids_with_sentinels = [
            np.frombuffer(encoded, np.int32) for encoded in self._cache.encode(segments)
        ]
        ids = [raw_ids[raw_ids != _MISMATCH_SENTINEL] for raw_ids in ids_with_sentinels]
        return {
            "ids": ids,
            "n_tokens": [len(token_ids) for token_ids in ids],
            "n_byte_tokens": [
                np.count_nonzero(self._is_byte.take(token_ids)) for token_ids in ids
            ],
            "parity": [
                len(token_ids) == len(raw_ids)
                for token_ids, raw_ids in zip(ids, ids_with_sentinels)
            ],
        }

    def _encode_segments(self, segments: list[str]) -> Iterator[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            segments, add_special_tokens=False
        )
        for encoding, expected in zip(
            encodings, self._second_opinion.encode(segments, num_threads=1)
        ):
            ids = encoding.ids
            yield array(
                "i", ids if ids == expected else [*ids, _MISMATCH_SENTINEL]
            ).tobytes()


class _Decoder:
    def __init__(self, proto: bytes) -> None:
        self._model = PieceModel.parse(proto)
        self._surfaces = pa.array(self._model.surfaces(), pa.large_binary())
        self._unknown_id = self._model.unknown_id
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in self._model.pieces]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        return pa.array(
            [self._text(ids.values) if ids.is_valid else None for ids in id_lists],
            pa.string(),
        )

    def _text(self, raw_ids: pa.Array) -> str:
        ids = (raw_ids.fill_null(-1) if raw_ids.null_count else raw_ids).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        # Fallback bytes do not combine across a control piece.
        segments = np.split(ids, np.flatnonzero(self._is_control.take(ids)))
        return "".join(map(self._spell, segments))[self._n_dummy_spaces(ids) :]

    def _spell(self, ids: np.ndarray) -> str:
        surfaces = self._surfaces.take(ids)
        text_bytes = surfaces.buffers()[2][: surfaces.total_values_length].to_pybytes()
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return _INVALID_UTF8_BYTE.sub(
                "\ufffd", text_bytes.decode(errors="surrogateescape")
            )

    def _n_dummy_spaces(self, ids: np.ndarray) -> int:
        """Count the leading space markers that do not represent spaces in the text."""
        model, count = self._model, 0
        if model.add_dummy_prefix or model.remove_extra_whitespace:
            for text, _, kind in map(model.pieces.__getitem__, ids):
                count += text.startswith(SPACE_MARKER)
                if kind != PieceType.CONTROL and not (
                    text == SPACE_MARKER and model.remove_extra_whitespace
                ):
                    break
        return count


@functools.lru_cache(maxsize=1)
def _get_encoder(proto: bytes) -> _Encoder:
    """Return the encoder, cached per Python worker so that it and its segment cache are reused across tasks."""
    return _Encoder(proto)


@functools.lru_cache(maxsize=1)
def _get_decoder(proto: bytes) -> _Decoder:
    return _Decoder(proto)
