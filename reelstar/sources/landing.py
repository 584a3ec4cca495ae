"""Read and write a directory of Parquet tables, such as the landing zone for crawl responses."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelstar.folders import StoragePath, isolated_commit
from reelstar.operators.keys import union_all
from reelstar.operators.pruning import TimeRange, prune_to_matching
from reelstar.sources.payloads import PAYLOADS, REQUEST_KEY_COLUMNS, Payload
from reelstar.sources.revisions import (
    Revisions,
    resolve_latest_partitions,
    list_partition_folders,
    parse_partition_value,
)
from reelstar.tables import RUNS, Table

# Directory name suffixes for a table's base files and for its revisions.
BASE_SUFFIX = ".parquet"
REVISIONS_SUFFIX = ".revisions"

# Approximate micro-batch size when processing a backlog, so an interrupted stream loses little work.
BYTES_PER_BATCH = 256 * 2**30

# An archive has one row per request: the raw table's columns, whether the response is usable, the number of other rows
# dropped for that request, and a checksum of the IDs of those that were in the feed when the row was written.
ARCHIVE_TABLES = {
    payload: replace(
        payload.table,
        ddl=f"{payload.table.ddl}, usable boolean, dropped bigint, checksum bigint",
        key=REQUEST_KEY_COLUMNS,
    )
    for payload in PAYLOADS
}


@dataclass(frozen=True)
class Feed:
    """Landing zone data: the manifest of completed runs and the three response tables.

    An archive's feed also includes ``dropped``: each retained response's ``run_ts`` and the number of
    other responses dropped for the same request.
    """

    runs: DataFrame
    listing: DataFrame
    detail: DataFrame
    person: DataFrame
    dropped: DataFrame | None = None

    def responses(self, payload: Payload) -> DataFrame:
        return getattr(self, payload.feed)

    def where(self, condition: Column) -> Feed:
        """Filter all tables by a condition on ``run_ts``."""
        dfs = (self.runs, self.listing, self.detail, self.person, self.dropped)
        return Feed(*(df.where(condition) for df in dfs if df is not None))

    def with_limit(self, limit: int | None) -> Feed:
        """Return the feed with the same row limit set on every run; ``None`` means no limit."""
        return replace(self, runs=self.runs.withColumn("n", lit(limit).cast("int")))


class TableFolder:
    """Tables stored at ``<root>/<name>.parquet``, each as a single file or a directory of files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}{BASE_SUFFIX}"

    def create(self, table: Table) -> None:
        StoragePath(self.spark, self.path(table)).make_folder()

    @property
    def archive_mark(self) -> StoragePath:
        """Path of the empty marker directory that identifies these tables as an archive."""
        return StoragePath(self.spark, f"{self.root}/_ARCHIVE")

    def revisions(self, table: Table) -> Revisions:
        """Return the revision store for full-table and partition rewrites."""
        return Revisions(
            StoragePath(self.spark, f"{self.root}/{table.name}{REVISIONS_SUFFIX}")
        )

    def read(self, table: Table, time_range: TimeRange | None = None) -> DataFrame:
        """Read the table's current snapshot. Files are listed eagerly, so later writes are not visible.

        ``time_range`` filters on the partition column. Partitions outside the range are pruned
        before their files are listed.
        """
        reader = self.spark.read.schema(table.ddl)
        layers = [
            StoragePath(self.spark, self.path(table)),
            *self.revisions(table).complete(),
        ]
        partition_layers = (
            resolve_latest_partitions(layers)
            if table.partition and (time_range is not None or layers[1:])
            else {}
        )
        if partition_layers:
            selected = [
                name
                for name in partition_layers
                if time_range is None or time_range.has_day(_parse_partition_date(name))
            ]
            paths = {
                layer: [
                    f"{layer}/{name}"
                    for name in selected
                    if partition_layers[name] is layer
                ]
                for layer in layers
            }
            df = union_all(
                reader.option("basePath", str(layer)).parquet(*paths[layer])
                for layer in layers
            )
        else:
            df = reader.parquet(str(layers[-1]))
        return (
            df if time_range is None else df.where(time_range.covers(table.partition))
        ).select(*table.columns)

    def superseded(self) -> list[str]:
        """List the directories superseded by a revision, which readers no longer need."""
        root, stale_paths = StoragePath(self.spark, self.root), []
        for name in (
            name for name in root.folder_names() if name.endswith(REVISIONS_SUFFIX)
        ):
            layers = [
                root / (name.removesuffix(REVISIONS_SUFFIX) + BASE_SUFFIX),
                *Revisions(root / name).complete(),
            ]
            if latest := resolve_latest_partitions(layers):
                stale_paths += [
                    layer / part
                    for layer in layers
                    for part in list_partition_folders(layer)
                    if latest[part] is not layer
                ]
            else:
                stale_paths += [layer for layer in layers[:-1] if layer.exists()]
        return [str(path) for path in stale_paths]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without repartitioning, to avoid shuffling response bodies."""
        with isolated_commit(df.sparkSession):
            table.conform(df).write.parquet(
                self.path(table), mode="append", partitionBy=table.partition
            )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically replace the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self.revisions(table).add(
            lambda path: table.conform(df).write.parquet(
                path, partitionBy=table.partition
            )
        )

    def responses(self, payload: Payload) -> DataFrame:
        return self.read(payload.table)

    def feed(self, runs: DataFrame | None = None) -> Feed:
        """Return the full feed, or only the given manifest rows and their responses."""
        time_range = None if runs is None else TimeRange.of(runs, "run_ts")

        def read_for_runs(table: Table) -> DataFrame:
            return (
                self.read(table)
                if runs is None
                else prune_to_matching(
                    self.read(table, time_range), runs, "run_ts", time_range
                )
            )

        feed = Feed(
            self.read(RUNS) if runs is None else runs,
            *(read_for_runs(payload.table) for payload in PAYLOADS),
        )
        if not self.archive_mark.exists():
            return feed
        return replace(
            feed,
            dropped=union_all(map(read_for_runs, ARCHIVE_TABLES.values())).select(
                "run_ts", "dropped"
            ),
        )

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a stream that processes each new file once."""
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        path = self.path(table)
        if StoragePath(self.spark, path).is_file():
            # The file stream source requires a directory or a glob, so match a single file with a glob.
            path = f"{self.root}/{{{table.name}{BASE_SUFFIX}}}"
        return reader.parquet(path).select(*table.columns)


def _parse_partition_date(folder_name: str) -> date:
    """Parse the date from the name of a date or timestamp partition directory."""
    return date.fromisoformat(parse_partition_value(folder_name)[: len("yyyy-mm-dd")])
