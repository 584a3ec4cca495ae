"""Find equal texts by comparing recipes of content-defined chunks. Only built-in functions are used.

Texts are cut where their own bytes say, so a passage gives the same chunks wherever it occurs. Each task sends
its distinct chunks through one shuffle, which verifies that a fingerprint stands for a single chunk. From then on
a text is the ordered list of its chunks' identifiers, a small fraction of its size. Equal recipes mean equal
bytes, whatever the fingerprints do.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    decode,
    encode,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelstar.llm.groups import deduplicate_by_key, with_group_totals
from reelstar.llm.texts import text_bytes
from reelstar.scratch import Scratch, stage


@dataclass(frozen=True)
class ChunkingConfig:
    """Past ``min_bytes``, a chunk ends at the first ``window`` bytes that all pass their test, or at ``max_bytes``.

    Each place in the window passes a fixed, arbitrary half of the byte values, so about one position in
    ``2**window`` is a boundary. A regular expression can apply such a hash, unlike a rolling one.
    """

    min_bytes: int = 512
    max_bytes: int = 8192
    window: int = 8
    fingerprint_bits: int = 64

    def chunks(self, content: Column) -> Column:
        """The chunks of a binary value, as strings of one character per byte. An empty value is one empty chunk."""
        boundary = "".join(map(_boundary_byte_class, range(self.window)))
        pattern = f"(?s).{{{self.min_bytes},{self.max_bytes - self.window}}}?{boundary}|.{{1,{self.max_bytes}}}|\\A"
        return regexp_extract_all(decode(content, "ISO-8859-1"), lit(pattern), 0)

    def fingerprint(self, chunk: str) -> Column:
        return shiftright(xxhash64(chunk), 64 - self.fingerprint_bits)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Per row: ``id``, ``keep_id`` (the largest id with the same text), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared unchanged and whole, with null as empty. A null id counts as the smallest. Rows that repeat
    both id and text each count in ``group_size`` and get the same answer. No rows give no rows, and other
    columns are ignored.
    """
    recipes = _build_chunk_recipes(
        docs.select(
            col(id_column).alias("id"), text_bytes(text_column).alias("content")
        ),
        chunking,
    )
    grouped = with_group_totals(
        recipes, "recipe", "id", keep_id=(F.max, "id"), group_size=(F.sum, "rows")
    )
    repeated = grouped.withColumn("row", explode(sequence(lit(1), "rows")))
    kept = col("id").eqNullSafe(col("keep_id"))
    return repeated.select(
        "id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Exactly one row per distinct text, that with the largest id, with all its columns unchanged."""
    found = find_exact_duplicates(
        docs, id_column=id_column, text_column=text_column, chunking=chunking
    )
    key = struct(
        col(id_column).alias("id"),
        sha2(text_bytes(text_column), 256).alias("text_sha256"),
    )
    return deduplicate_by_key(
        docs,
        key,
        found.where("group_size > 1").select(
            struct("id", "text_sha256").alias("key"), "kept"
        ),
    )


def _build_chunk_recipes(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Per distinct id and text: its ``text_sha256``, its ``recipe``, and in how many ``rows`` it came."""
    digested = texts.withColumn("text_sha256", sha2("content", 256))
    pieces = posexplode(chunking.chunks(col("content"))).alias("place", "chunk")
    chunks = digested.select("id", "text_sha256", pieces).withColumn(
        "chunk", encode("chunk", "ISO-8859-1")
    )
    fingerprint = chunking.fingerprint("chunk")
    with Scratch(texts.sparkSession, "exact_dedup") as scratch:
        meanings = (
            chunks.select("chunk")
            .distinct()
            .groupBy(fingerprint.alias("fingerprint"))
            .count()
        )
        ambiguous = scratch.stage(meanings.where("count > 1"), "ambiguous")
        checked = chunks.withColumn("fingerprint", fingerprint).join(
            ambiguous, "fingerprint", "left"
        )
        # The rare chunk whose fingerprint is ambiguous is identified by its own bytes as well.
        identifier = struct(
            "fingerprint", when(col("count") > 1, F.hex("chunk")).alias("chunk")
        )
        steps = sort_array(collect_set(struct("place", identifier.alias("identifier"))))
        recipes = checked.groupBy("id", "text_sha256").agg(
            steps["identifier"].alias("recipe"),
            count_if(col("place") == 0).alias("rows"),
        )
        return stage(recipes, "recipes")


def _boundary_byte_class(place: int) -> str:
    """A character class that has one of every two neighbouring byte values."""
    coins = hashlib.shake_128(bytes([place])).digest(128)
    return (
        "["
        + "".join(f"\\x{2 * pair + coin % 2:02x}" for pair, coin in enumerate(coins))
        + "]"
    )
