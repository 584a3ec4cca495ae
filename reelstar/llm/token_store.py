"""Store a tokenized corpus as raw binary shards, with an index for constant-time document lookup by key.

shards/000000.bin   raw little-endian token ids; concatenating shards by file name gives the corpus in key order
index/000000.idx    a minimal perfect hash index over the keys in this hash partition
store.json          manifest with the token id dtype and the number of index partitions; written last
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, shiftrightunsigned, xxhash64
from xxhash import xxh64_intdigest

from reelstar.llm.files import (
    partition_byte_ranges,
    create_output_folder,
    open_file,
    published,
    read_ranges,
)
from reelstar.llm.texts import text_bytes
from reelstar.llm.token_index import ENTRY_DTYPE, IndexPart, serialize_index
from reelstar.llm.tokenizer_files import max_token_id, lasting_encoder
from reelstar.operators.copies import task_count
from reelstar.scratch import Scratch

# Each key string gets two XXH64 hashes, seeded with the hashes of these names to match Spark's multi-column xxhash64.
_HASH_COLUMNS = ("hash", "fingerprint")
_SPARK_SEED = 42


class TokenStore:
    """Reader for a completed store at an absolute path or URI. Keys are compared as strings, so 7 matches "7"."""

    def __init__(self, folder: str):
        self.folder = folder
        with open_file(f"{folder}/store.json") as file:
            manifest = json.loads(file.read())
        self.dtype = np.dtype(manifest["dtype"])
        self.documents = manifest["documents"]
        self._parts = manifest["parts"]
        self._loaded: dict[int, IndexPart] = {}

    def get(self, key: int | str | None) -> list[np.ndarray]:
        """Return the token ids of each document stored under ``key``, using three small reads and no Spark job."""
        hashes = [xxh64_intdigest(name.encode(), _SPARK_SEED) for name in _HASH_COLUMNS]
        if key is not None:
            hashes = [xxh64_intdigest(str(key).encode(), seed) for seed in hashes]
        part_id = (hashes[0] >> 1) % self._parts
        itemsize = self.dtype.itemsize
        with open_file(_index_file(self.folder, part_id)) as file:
            if part_id not in self._loaded:
                self._loaded[part_id] = IndexPart(file)
            _, entries = self._loaded[part_id].find(file, np.array([hashes], np.uint64))
        documents = []
        for shard, n_tokens, shard_start, _ in entries.tolist():
            with open_file(_shard_file(self.folder, shard)) as file:
                documents.append(
                    np.frombuffer(
                        file.read_at(n_tokens * itemsize, shard_start * itemsize),
                        self.dtype,
                    )
                )
        return documents

    def fetch(self, keys: DataFrame, key_column: str = "doc_id") -> DataFrame:
        """Look up ``keys`` and return one row per matching document: ``key``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids as little-endian
        unsigned 32-bit integers. Lookup keys are deduplicated, and keys missing from the store produce no rows.
        """
        folder, dtype = self.folder, self.dtype
        keys_df = keys.select(col(key_column).alias("key")).distinct()
        base_schema = f"key {keys_df.schema['key'].dataType.simpleString()}, start long, n_tokens long"

        def lookup_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                with open_file(_index_file(folder, batch["part"][0].as_py())) as file:
                    rows, entries = IndexPart(file).find(file, _hash_pairs(batch))
                shards, n_tokens, shard_start, start = (
                    entries[name].astype(np.int64) for name in ENTRY_DTYPE.names
                )
                files = pa.array(
                    [_shard_file(folder, shard) for shard in shards.tolist()],
                    pa.string(),
                )
                location = {
                    "file": files,
                    "offset": shard_start * dtype.itemsize,
                    "length": n_tokens * dtype.itemsize,
                }
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "start": start,
                        "n_tokens": n_tokens,
                        **location,
                    }
                )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, contents in chain.from_iterable(map(read_ranges, batches)):
                ids = pa.array(
                    [
                        np.frombuffer(content, dtype).astype("<u4").tobytes()
                        for content in contents
                    ]
                )
                yield rows.select(["key", "start", "n_tokens"]).append_column(
                    "ids", ids
                )

        by_part = (
            keys_df.select("key", *_key_hashes())
            .withColumn("part", _index_part_id(self._parts))
            .groupBy("part")
        )
        ranges = by_part.applyInArrow(
            lookup_ranges, f"{base_schema}, file string, offset long, length long"
        )
        return partition_byte_ranges(ranges, "token_ranges").mapInArrow(
            read_tokens, f"{base_schema}, ids binary"
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    key_column: str = "doc_id",
    text_column: str = "text",
    special_tokens: bool = True,
    shard_text_bytes: int = 256 << 20,
    keys_per_part: int = 100_000,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new ``folder`` in ascending key order.

    Texts are range-partitioned by key in a single shuffle, and each task streams one shard. A null or empty text
    produces only ``end_id``. Null keys sort first. Rows with duplicate keys are stored consecutively, sorted by text,
    and a lookup returns all of them. Empty input produces a store with no shards. Other columns are ignored.

    The shard count keeps the average text per shard within ``shard_text_bytes``, which limits the cost of a task
    retry. If ``special_tokens`` is false, special token strings are encoded as plain text and cannot inject an end id.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = "<u2" if max(max_token_id(tokenizer_json), end_id) < 1 << 16 else "<u4"
    target = create_output_folder(docs.sparkSession, folder)
    (target / "shards").make_folder()
    (target / "index").make_folder()
    texts = docs.select(
        col(key_column).alias("key"), text_bytes(text_column).alias("text")
    )
    min_shards = math.ceil(
        (texts.agg(F.sum(length("text"))).first()[0] or 0) / shard_text_bytes
    )
    partitioned_df = texts.repartitionByRange(
        max(min_shards, task_count(docs.sparkSession)), "key"
    )
    sorted_df = partitioned_df.sortWithinPartitions("key", "text").select(
        *_key_hashes(), "text"
    )
    with Scratch(docs.sparkSession, "token_store") as scratch:
        shard_entries = _write_shards(
            sorted_df, str(target), tokenizer_json, special_tokens, dtype, end_id
        )
        entries = scratch.stage(shard_entries, "entries")
        # Collects only one row per task that wrote a shard.
        shard_stats = sorted(
            entries.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).collect()
        )
        starts = list(
            accumulate((n_tokens for _, n_tokens, _ in shard_stats), initial=0)
        )
        n_docs = sum(count for _, _, count in shard_stats)
        n_parts = max(1, math.ceil(n_docs / keys_per_part))
        shard_starts = {
            shard: start for (shard, _, _), start in zip(shard_stats, starts)
        }
        scratch.stage(
            _write_index(entries, str(target), shard_starts, n_parts), "parts"
        )
    manifest = {
        "dtype": dtype,
        "end_id": end_id,
        "documents": n_docs,
        "tokens": starts[-1],
        "parts": n_parts,
    }
    with published(f"{target}/store.json") as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore(str(target))


def _write_shards(
    sorted_df: DataFrame,
    folder: str,
    tokenizer_json: str,
    special_tokens: bool,
    dtype: str,
    end_id: int,
) -> DataFrame:
    tokenizer_broadcast = sorted_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = lasting_encoder(tokenizer_broadcast.value, special_tokens)
        shard, offset = TaskContext.get().partitionId(), 0
        with published(_shard_file(folder, shard)) as file:
            for batch in chain([first_batch], batches):
                lengths = []
                for ids in encode(batch["text"]):
                    lengths.append(ids.value_lengths().to_numpy())
                    file.write(
                        np.insert(
                            ids.flatten().to_numpy().astype(dtype),
                            np.cumsum(lengths[-1]),
                            end_id,
                        )
                    )
                sizes = np.concatenate(lengths, dtype=np.int64) + 1
                location = {
                    "shard": np.full(len(batch), shard),
                    "shard_start": offset + np.cumsum(sizes) - sizes,
                }
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in _HASH_COLUMNS},
                        **location,
                        "n_tokens": sizes,
                    }
                )
                offset += sizes.sum()

    return sorted_df.mapInArrow(
        write_shard,
        "hash long, fingerprint long, shard long, shard_start long, n_tokens long",
    )


def _write_index(
    entries: DataFrame, folder: str, shard_starts: dict[int, int], n_parts: int
) -> DataFrame:
    def write_partition(part: pa.Table, part_entries: pa.Table) -> pa.Table:
        records = np.zeros(len(part_entries), ENTRY_DTYPE)
        for name in ("shard", "n_tokens", "shard_start"):
            records[name] = part_entries[name].to_numpy()
        records["start"] = [
            shard_starts[shard] + offset for shard, _, offset, _ in records.tolist()
        ]
        with published(_index_file(folder, part["part"][0].as_py())) as file:
            file.write(serialize_index(_hash_pairs(part_entries), records))
        return part

    # Cogroup with all partition ids so that empty partitions also get an index file.
    part_ids = entries.sparkSession.range(n_parts).toDF("part")
    by_part = entries.withColumn("part", _index_part_id(n_parts)).groupBy("part")
    return (
        part_ids.groupBy("part")
        .cogroup(by_part)
        .applyInArrow(write_partition, "part long")
    )


def _key_hashes() -> list[Column]:
    return [
        xxhash64(lit(name), col("key").cast("string")).alias(name)
        for name in _HASH_COLUMNS
    ]


def _hash_pairs(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in _HASH_COLUMNS]).view(
        np.uint64
    )


def _index_part_id(n_parts: int) -> Column:
    return shiftrightunsigned("hash", 1) % n_parts


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:06d}.bin"


def _index_file(folder: str, part_id: int) -> str:
    return f"{folder}/index/{part_id:06d}.idx"
