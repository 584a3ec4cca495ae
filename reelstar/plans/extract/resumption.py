"""Checkpoint parsed data so that a restarted load can resume from it."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, shiftright, xxhash64

from reelstar.folders import StoragePath
from reelstar.operators.keys import union_all
from reelstar.sources.landing import Feed
from reelstar.sources.payloads import PAYLOADS
from reelstar.sources.revisions import Revisions


class StageCache:
    """Cache of intermediate results for ``feed``, stored under ``workspace`` and keyed by the feed's fingerprint.

    Lookups rely only on the stored files. Any change to the runs, row limits or responses selects a different
    directory, and partially written results are never read.
    """

    def __init__(self, workspace: StoragePath, feed: Feed):
        self._folder = workspace / _fingerprint(feed)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, reusing a completed write under ``name`` if one exists."""
        revisions = Revisions(self._folder / name)
        completed_paths = revisions.complete() or [revisions.add(df.write.parquet)]
        return df.sparkSession.read.schema(df.schema).parquet(str(completed_paths[-1]))


def _fingerprint(feed: Feed) -> str:
    """Hash the manifest and response metadata. Landed response bodies are immutable, so they are not read."""
    tables = {
        "runs": feed.runs,
        **{payload.feed: feed.responses(payload).drop("body") for payload in PAYLOADS},
    }
    hashes = union_all(
        df.select(lit(name).alias("part"), xxhash64(*df.columns).alias("hash"))
        for name, df in tables.items()
    )
    # Pairs of duplicate rows cancel out in the XOR, but not in the sum.
    checksums = hashes.groupBy("part").agg(
        count("*"), bit_xor("hash"), F.sum(shiftright("hash", 32))
    )
    return hashlib.sha256(
        repr(sorted(map(tuple, checksums.collect()))).encode()
    ).hexdigest()
