"""Tokenize batches of texts, encoding each distinct word only once.

``SPLIT_PATTERN`` has no lookbehind, and no match crosses from non-whitespace into whitespace or from a letter
into a period or comma. Splitting a text at these boundaries and concatenating the words' token ids therefore gives
the same result as encoding the whole text. Splitting, deduplication and concatenation are all vectorized.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstar.llm.texts import slice_by_size, iter_text_batches

# Byte-level BPE pre-tokenization: contractions and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [
            *range(9, 14),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
SPLIT_PUNCTUATION = ".,"
BATCH_BYTES = 8 << 20
# Per-worker size limit for one tokenizer's cached words and token ids.
WORD_CACHE_BYTES = 16 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in WHITE_SPACE if not space.isascii()
]

WordEncoder = Callable[[list[str]], pa.ListArray]


class WordCache:
    """Caches token ids by word across batches, up to ``limit`` bytes. Once full, misses are encoded but not cached."""

    def __init__(self, limit: int = 0):
        self._limit = limit
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def ids_of(self, words: pa.BinaryArray, encode_words: WordEncoder) -> pa.ListArray:
        """Return the token ids for each of the distinct ``words``, calling ``encode_words`` only for cache misses."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        misses = words.filter(indices < 0)
        indices = np.where(
            indices < 0, len(self._words) + np.cumsum(indices < 0) - 1, indices
        )
        ids = pa.chunked_array(
            [self._ids, *map(encode_words, iter_text_batches([misses]))], TOKEN_IDS_TYPE
        ).combine_chunks()
        if self._words.nbytes + misses.nbytes + ids.nbytes <= self._limit:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(indices)


def encode_by_word(
    texts: pa.Array, encode_words: WordEncoder, known: WordCache | None = None
) -> Iterator[pa.ListArray]:
    """Yield batches of per-row token ids for a ``text_bytes`` column, encoding its words with ``encode_words``."""
    known = known or WordCache()
    sizes = pc.binary_length(texts).to_numpy()
    for row_slice in slice_by_size(sizes, BATCH_BYTES):
        content = b"".join(texts[row_slice].to_pylist())
        text_offsets = np.cumsum([0, *sizes[row_slice]])
        word_offsets = _word_bounds(np.frombuffer(content, np.uint8), text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = known.ids_of(words.dictionary, encode_words).take(words.indices)
        yield pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )


def _word_bounds(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of word boundaries in the texts' UTF-8 bytes. Skipping a valid split point is always safe."""
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_offsets] = True
    spaces = 2 + np.flatnonzero((content[2:] == ord(" ")) | (content[2:] == ord("\n")))
    after_multibyte_space = np.isin(
        content[spaces - 2].astype(np.uint16) << 8 | content[spaces - 1],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    is_boundary[spaces[(content[spaces - 1] > ord(" ")) & ~after_multibyte_space]] = (
        True
    )
    for delimiter in SPLIT_PUNCTUATION.encode():
        delimiter_offsets = 1 + np.flatnonzero(content[1:] == delimiter)
        is_boundary[delimiter_offsets[_IS_LETTER[content[delimiter_offsets - 1]]]] = (
            True
        )
    return np.flatnonzero(is_boundary).astype(np.int32)
