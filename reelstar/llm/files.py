"""Write and range-read binary files on shared storage from Spark tasks.

Tasks use PyArrow file systems, so folders must be on a supported one: a mounted disk, HDFS, S3, GCS or Azure
storage.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.folders import StoragePath
from reelstar.scratch import stage

TASK_BYTES = 64 << 20
REQUEST_BYTES = 1 << 20
# Reading through a gap of up to this size is cheaper than issuing another request.
GAP_BYTES = 1 << 14


def create_output_folder(spark: SparkSession, path: str) -> StoragePath:
    """Create an output folder. Fail if it already exists, to avoid mixing old and new files."""
    folder = StoragePath(spark, path)
    if folder.exists():
        raise FileExistsError(f"{folder} already exists.")
    folder.make_folder()
    return folder


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def list_published_files(folder: str) -> list[str]:
    """List the fully written (non-hidden) files in a folder, sorted by name."""
    fs, path = _resolve_uri(folder)
    names = sorted(file.base_name for file in fs.get_file_info(FileSelector(path)))
    return [f"{folder}/{name}" for name in names if not name.startswith(".")]


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, then rename the file to ``uri`` on success.

    A failed task leaves no partial output visible to readers, and a task that runs twice leaves one complete file.
    """
    fs, path = _resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.part")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=REQUEST_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def partition_byte_ranges(ranges: DataFrame, label: str) -> DataFrame:
    """Range-partition and sort by ``file`` and ``offset``, scaling the partition count with the total ``length``."""
    ranges = stage(ranges, label)
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        ranges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / TASK_BYTES),
    )
    return ranges.repartitionByRange(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")


def read_ranges(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield slices of a ``partition_byte_ranges`` batch with their bytes, coalescing nearby ranges into one read."""
    files, starts, lengths = (
        batch[name].to_pylist() for name in ("file", "offset", "length")
    )
    ends = [start + length for start, length in zip(starts, lengths)]
    for uri, row_indices in groupby(range(len(files)), files.__getitem__):
        with open_file(uri) as file:
            for group in _coalesce_ranges(row_indices, starts, ends):
                base_offset = starts[group[0]]
                data = file.read_at(
                    max(ends[row] for row in group) - base_offset, base_offset
                )
                contents = [
                    data[starts[row] - base_offset : ends[row] - base_offset]
                    for row in group
                ]
                if any(
                    len(content) < lengths[row] for content, row in zip(contents, group)
                ):
                    raise EOFError(f"{uri} ends before a range that its index names.")
                yield batch.slice(group[0], len(group)), contents


def _coalesce_ranges(
    row_indices: Iterator[int], starts: list[int], ends: list[int]
) -> Iterator[list[int]]:
    group = [next(row_indices)]
    for row in row_indices:
        if (
            starts[row] - ends[group[-1]] > GAP_BYTES
            or ends[row] - starts[group[0]] > REQUEST_BYTES
        ):
            yield group
            group = []
        group.append(row)
    yield group


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path. Spark URIs are not percent-encoded and use ``s3a`` for S3."""
    if uri.startswith("/"):
        return FileSystem.from_uri(uri)
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
