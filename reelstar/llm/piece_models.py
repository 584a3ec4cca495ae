"""Encode texts to token ids and decode token ids to bytes with a SentencePiece model."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from reelstar.llm.texts import iter_text_batches, with_leading_space
from reelstar.llm.words import (
    TOKEN_IDS_TYPE,
    WORD_CACHE_BYTES,
    SPLIT_PUNCTUATION,
    WordCache,
    encode_by_word,
)

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Matches pieces that cross a boundary where ``encode_by_word`` may split a text.
_CROSS_WORD_PATTERN = re.compile(
    rf"[^\x00-\x20][ \n]|[A-Za-z][{SPLIT_PUNCTUATION}]".encode()
)
# Serialized ``normalizer_spec {add_dummy_prefix: false}``. Appending it to the protobuf overrides any earlier value.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


def make_piece_encoder(
    model: bytes, *, known: WordCache | None = None
) -> Callable[[pa.Array], Iterator[pa.ListArray]]:
    """Return a function that encodes a ``text_bytes`` column into batches of token ids.

    If the model adds a leading space, preserves whitespace and has no cross-word pieces, each distinct word in a
    batch is encoded only once. Otherwise, whole texts are encoded. Both paths match whole-text encoding.
    """
    processor = SentencePieceProcessor(model_proto=model)

    def encode_batch(texts: list[str]) -> pa.ListArray:
        return pa.array(processor.encode(texts, num_threads=1), TOKEN_IDS_TYPE)

    preserves_whitespace = processor.normalize(" a  b\n ") == "  a  b\n ".replace(
        " ", SPACE_MARK
    )
    if not preserves_whitespace or any(
        map(_CROSS_WORD_PATTERN.search, _decode_vocabulary(processor))
    ):
        return lambda column: map(encode_batch, iter_text_batches([column]))
    processor = SentencePieceProcessor(model_proto=model + _NO_DUMMY_PREFIX)
    return lambda column: encode_by_word(
        with_leading_space(column), encode_batch, known
    )


@lru_cache(maxsize=1)
def lasting_piece_encoder(model: bytes) -> Callable[[pa.Array], Iterator[pa.ListArray]]:
    """Return a :func:`make_piece_encoder` encoder with a bounded word cache, reused across a worker's tasks."""
    return make_piece_encoder(model, known=WordCache(WORD_CACHE_BYTES))


def piece_bytes(model: bytes) -> pa.BinaryArray:
    """Return the bytes for each token id: its piece with spaces restored, or the raw byte for a ``<0xHH>`` piece."""
    return pa.array(
        _decode_vocabulary(SentencePieceProcessor(model_proto=model)), pa.binary()
    )


def _decode_vocabulary(processor: SentencePieceProcessor) -> list[bytes]:
    ids = list(range(len(processor)))
    return [
        (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for piece, is_byte in zip(processor.id_to_piece(ids), processor.is_byte(ids))
    ]
