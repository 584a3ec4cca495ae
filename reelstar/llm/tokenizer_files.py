"""Encode text as token ids using a tokenizer in the Hugging Face ``tokenizers`` JSON format."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from reelstar.llm.texts import iter_text_batches
from reelstar.llm.words import (
    TOKEN_IDS_TYPE,
    WORD_CACHE_BYTES,
    SPLIT_PUNCTUATION,
    WHITE_SPACE,
    WordCache,
    encode_by_word,
)

_WORDS_PER_CALL = 64


def make_text_encoder(
    definition: str, *, special_tokens: bool = True, known: WordCache | None = None
) -> Callable[[pa.Array], Iterator[pa.ListArray]]:
    """Build a function that encodes a ``text_bytes`` column in batches, without extra tokens, padding or truncation.

    Plain byte-level BPE encodes each distinct word once per batch, which gives the same ids several times faster.
    Other tokenizers encode whole texts. If ``special_tokens`` is false, special token strings are plain text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = not special_tokens
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not _is_plain_byte_level(tokenizer):
        return lambda column: (
            pa.array(encode_texts(texts), TOKEN_IDS_TYPE)
            for texts in iter_text_batches([column])
        )
    byte_lengths = _bytes_per_token(tokenizer)

    def encode_words(words: list[str]) -> pa.ListArray:
        # Per-call overhead far exceeds the cost of a word, so concatenate words where the token boundary is preserved.
        starts = [
            i
            for i, word in enumerate(words)
            if i % _WORDS_PER_CALL == 0
            or word[0] not in WHITE_SPACE
            or words[i - 1][-1] in WHITE_SPACE
        ]
        chunks = [
            "".join(words[start:stop])
            for start, stop in pairwise([*starts, len(words)])
        ]
        ids = np.fromiter(chain.from_iterable(encode_texts(chunks)), np.int32)
        word_offsets = np.cumsum([0, *map(len, map(str.encode, words))])
        return pa.ListArray.from_arrays(
            np.cumsum(byte_lengths[ids]).searchsorted(word_offsets, "right"), ids
        )

    return lambda column: encode_by_word(column, encode_words, known)


@lru_cache(maxsize=1)
def lasting_encoder(
    definition: str, special_tokens: bool
) -> Callable[[pa.Array], Iterator[pa.ListArray]]:
    """Return a :func:`make_text_encoder` encoder with a bounded word cache, reused across a worker's tasks."""
    return make_text_encoder(
        definition, special_tokens=special_tokens, known=WordCache(WORD_CACHE_BYTES)
    )


def max_token_id(definition: str) -> int:
    return max(Tokenizer.from_str(definition).get_vocab().values())


def token_bytes(definition: str) -> pa.BinaryArray:
    """Return the raw bytes of each token in a byte-level tokenizer, indexed by token id."""
    tokenizer = Tokenizer.from_str(definition)
    # Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
    printable = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    bytes_by_id = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = token.translate(byte_decoder).encode("latin-1")
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits only by ``SPLIT_PATTERN`` and its tokens exactly reproduce the input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(character) is not None
            for character in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(WHITE_SPACE + SPLIT_PUNCTUATION)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray:
    sizes = {
        token_id: len(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)
