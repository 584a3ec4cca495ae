"""Byte-level BPE tokenization from a ranked vocabulary, backed by SentencePiece.

SentencePiece BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, leftmost first. With one
character per byte, the negated rank as the score and no normalisation, this matches the tiktoken merge rule. The
model is serialised directly from the vocabulary, without training.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, pre_tokenizers

from reelstar.llm.texts import SLICE_BYTES, list_array, slice_by_size, text_bytes
from reelstar.llm.words import SPLIT_PATTERN, encode_by_word

# Visible ASCII maps to itself. Every other byte b maps to U+0100 + b, which is never treated as whitespace.
_BYTE_TO_CHAR = [byte if 0x21 <= byte <= 0x7E else 0x100 + byte for byte in range(256)]
_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(_BYTE_TO_CHAR)}
# Placeholder pieces are prefixed with a character that no byte maps to.
_RESERVED = "\N{DOUBLE QUESTION MARK}"
# Enum values from the SentencePiece model format.
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_BPE_MODEL_TYPE = 2


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the vocabulary from a ``.tiktoken`` file, which has one base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised SentencePiece BPE model in which each token's id is its rank."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary must have a token for each of the 256 bytes."
        )
    tokens = {rank: token for token, rank in ranks.items() if token}
    unknown_id = max(tokens) + 1

    def serialise_piece(rank: int) -> bytes:
        text = _bytes_to_piece(tokens[rank]) if rank in tokens else f"{_RESERVED}{rank}"
        piece_type = (
            _NORMAL if rank in tokens else _UNKNOWN if rank == unknown_id else _CONTROL
        )
        return (
            _encode_field(1, text.encode())
            + _encode_field(2, -float(rank))
            + _encode_field(3, piece_type)
        )

    pieces = b"".join(
        _encode_field(1, serialise_piece(rank)) for rank in range(unknown_id + 1)
    )
    # Model type, vocabulary size and unknown token id.
    trainer_spec = (
        _encode_field(3, _BPE_MODEL_TYPE)
        + _encode_field(4, unknown_id + 1)
        + _encode_field(40, unknown_id)
    )
    # Fields 3 to 5 disable the dummy prefix, extra whitespace removal and whitespace escaping.
    normaliser_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return pieces + _encode_field(2, trainer_spec) + _encode_field(3, normaliser_spec)


def encode(
    docs: DataFrame,
    model: bytes,
    *,
    text_column: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add or replace the column ``output`` with the token ids of the full text.

    Each ``SPLIT_PATTERN`` match is encoded independently, with no special tokens. Null or empty text yields no ids.
    There is no shuffle, duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _Codec(broadcast_model.value).encode(batches)

    # Spark never duplicates a non-deterministic call, so each text is encoded once regardless of how its ids are used.
    return docs.withColumn(
        output, bpe_encode.asNondeterministic()(text_bytes(text_column))
    )


def decode(
    docs: DataFrame,
    model: bytes,
    *,
    ids_column: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add or replace the binary column ``output`` with the bytes decoded from the token ids.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("binary")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Codec(broadcast_model.value).decode, batches)

    return docs.withColumn(output, bpe_decode(col(ids_column)))


def encode_and_decode(
    docs: DataFrame, model: bytes, *, text_column: str = "text", output: str = "bpe"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single Python worker.

    Adds or replaces the struct column ``output`` with fields ``token_ids`` and ``decoded``. Null or empty text yields
    no ids and decodes to empty bytes, and long text is never truncated. There is no shuffle, duplicate rows are
    preserved, and empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("token_ids array<int>, decoded binary")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(broadcast_model.value)
        for ids in codec.encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

    return docs.withColumn(
        output, bpe_round_trip.asNondeterministic()(text_bytes(text_column))
    )


class _Codec:
    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        self._ids = {piece: [token_id] for token_id, piece in enumerate(self._pieces)}
        self._split = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        return chain.from_iterable(
            encode_by_word(batch, self._encode_words) for batch in batches
        )

    def decode(self, batch: pa.ListArray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        lengths = batch.value_lengths().fill_null(0).to_numpy()
        texts = []
        for row_slice in slice_by_size(lengths, SLICE_BYTES):
            ids = batch[row_slice].flatten().fill_null(unknown_id).to_numpy()
            tokens = self._tokens.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            texts.append(pc.binary_join(list_array(tokens, lengths[row_slice]), b""))
        return pc.if_else(
            batch.is_null(), None, pa.chunked_array(texts, pa.binary()).combine_chunks()
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        matches = [self._split(word) for word in words]
        pre_tokens = [
            _bytes_to_piece(match.encode()) for match, _ in chain.from_iterable(matches)
        ]
        merged_ids = self._processor.encode(pre_tokens, num_threads=1)
        # A pre-token found in the vocabulary encodes as that single token, even if no merge sequence produces it.
        ids = list(map(self._ids.get, pre_tokens, merged_ids))
        word_ends = np.cumsum(list(map(len, ids)))[
            np.cumsum(list(map(len, matches))) - 1
        ]
        return list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.diff(word_ends, prepend=0),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table from token id to bytes, with nulls for placeholder ids."""
        return pa.array(
            [
                None if piece.startswith(_RESERVED) else _piece_to_bytes(piece)
                for piece in self._pieces
            ]
        )


def _bytes_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_bytes(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
