"""Serialize and read one partition of a token store's index, a file that maps keys to document locations.

The file is little-endian and contains a header, the bit arrays of a minimal perfect hash function, one slot per key
and one entry per document. Each slot holds its key's entry range and a fingerprint used to reject unknown keys.
The keys themselves are not stored.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from reelstar.llm.perfect_hash import PerfectHash

# A document's shard, token count, and token offsets within the shard and within the whole store.
ENTRY_DTYPE = np.dtype(
    [("shard", "<u4"), ("n_tokens", "<u4"), ("shard_start", "<u8"), ("start", "<u8")]
)
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("first_entry", "<u4"), ("entries", "<u4")]
)
_MAGIC = b"TOKIDX01"
# Magic bytes, followed by the counts of hash levels, 64-bit words and slots.
_HEADER_FORMAT = "<8sQQQ"


def serialize_index(keys: np.ndarray, entries: np.ndarray) -> bytes:
    """Serialize an index of ``entries``, each keyed by the (hash, fingerprint) in the matching row of ``keys``."""
    perfect_hash = PerfectHash.build(np.unique(keys, axis=0))
    slot_ids = perfect_hash.slots(keys)
    counts = np.bincount(slot_ids)
    slots = np.zeros(len(counts), _SLOT_DTYPE)
    slots["fingerprint"][slot_ids] = keys[:, 1]
    slots["first_entry"], slots["entries"] = np.cumsum(counts) - counts, counts
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(perfect_hash.level_words),
        len(perfect_hash.words),
        len(slots),
    )
    tables = (
        perfect_hash.level_words,
        perfect_hash.words,
        slots,
        entries[np.lexsort((entries["start"], slot_ids))],
    )
    return header + b"".join(table.tobytes() for table in tables)


class IndexPart:
    """Reader for one index partition. Keeps only the hash function in memory; a key lookup takes two small reads."""

    def __init__(self, file: pa.NativeFile):
        header_size = struct.calcsize(_HEADER_FORMAT)
        magic, n_levels, n_words, n_slots = struct.unpack(
            _HEADER_FORMAT, file.read_at(header_size, 0)
        )
        if magic != _MAGIC:
            raise ValueError("This is not the index of a token store.")
        hash_data = np.frombuffer(
            file.read_at(8 * (n_levels + n_words), header_size), "<u8"
        )
        self._function = PerfectHash(hash_data[:n_levels], hash_data[n_levels:])
        self._slots_at = header_size + hash_data.nbytes
        self._entries_at = self._slots_at + n_slots * _SLOT_DTYPE.itemsize

    def find(
        self, file: pa.NativeFile, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` and return the key's row index and the index entry for each matching document."""
        slot_ids = self._function.slots(keys)
        rows = np.flatnonzero(slot_ids >= 0)
        slots = _read_rows(file, self._slots_at, _SLOT_DTYPE, slot_ids[rows])
        counts = np.where(
            slots["fingerprint"] == keys[rows, 1], slots["entries"], 0
        ).astype(np.int64)
        entry_ids = np.arange(counts.sum()) + np.repeat(
            slots["first_entry"] - (np.cumsum(counts) - counts), counts
        )
        return np.repeat(rows, counts), _read_rows(
            file, self._entries_at, ENTRY_DTYPE, entry_ids
        )


def _read_rows(
    file: pa.NativeFile, table_offset: int, dtype: np.dtype, rows: np.ndarray
) -> np.ndarray:
    """Fetch the given rows of a table in the file with a single range read that covers them all."""
    if not len(rows):
        return np.empty(0, dtype)
    first, last = int(rows.min()), int(rows.max())
    buffer = file.read_at(
        (last + 1 - first) * dtype.itemsize, table_offset + first * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype)[rows - first]
