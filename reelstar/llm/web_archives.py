"""Read and write WACZ web archives: ZIP packages with WARC files as stored members and a CDXJ record index.

Packages are read without extraction. A first pass reads each ZIP directory and its indexes to compute every
record's byte range in the ZIP file. The ranges are then partitioned, so many tasks can read a large package.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from reelstar.llm.files import (
    partition_byte_ranges,
    create_output_folder,
    open_file,
    published,
    read_ranges,
)
from reelstar.llm.groups import with_group_totals
from reelstar.llm.texts import text_bytes
from reelstar.llm.warc import (
    REVISIT,
    Record,
    parse_index_entries,
    build_page_record,
    parse_record,
)
from reelstar.llm.zip_directory import STORED, BadArchive, read_directory
from reelstar.operators.joins import lookup_join
from reelstar.scratch import Scratch, stage

_WARC_NAME = "data.warc.gz"
_LOCATION_FIELDS = [("file", pa.string()), ("offset", pa.int64())]
_INDEX_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        ("length", pa.int64()),
        ("url", pa.string()),
        ("media_type", pa.string()),
    ]
)
_TEXT_FIELDS = (
    "record_type",
    "record_id",
    "refers_to_record",
    "page_id",
    "url",
    "captured_at",
    "payload_digest",
)
_RECORDS_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        *((name, pa.string()) for name in _TEXT_FIELDS),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    records_per_package: int = 200_000,
) -> None:
    """Write one record per page to ``.wacz`` packages in a new ``folder``, followed by a ``_SUCCESS`` marker.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) is
    written as a response and the others as revisits. Rows with the same id and payload as the response are also
    written as responses. Null HTML becomes an empty payload. A missing URL defaults to ``urn:page:<id>``, and
    spaces and control characters in URLs are percent-encoded. Large pages are never split or truncated.
    Empty input produces no packages. Other columns are ignored.
    """
    target = create_output_folder(pages.sparkSession, folder)
    root = str(target)
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    url = col(url_column).cast("string")
    input_df = pages.select(
        col(id_column).alias("id"),
        url.alias("url"),
        text_bytes(html_column).alias("html"),
    )
    # Deduplicate on SHA-256 because SHA-1 has known collisions.
    keyed_df = input_df.withColumn(
        "page", struct("id", unhex(sha2("html", 256)).alias("payload"))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        records = (
            build_page_record(*(value.as_py() for value in row), timestamp)
            for row in rows
        )
        for package_id, first_record in enumerate(records):
            uri = f"{root}/part-{TaskContext.get().partitionId():06d}-{package_id:03d}.wacz"
            _write_package(
                uri, chain([first_record], islice(records, records_per_package - 1))
            )
            yield pa.record_batch({"file": [uri]})

    with Scratch(pages.sparkSession, "web_archives") as scratch:
        candidates = scratch.stage(
            keyed_df.where(F.length("html") >= min_revisit_bytes).select("page.*"),
            "payloads",
        )
        original_ids = with_group_totals(
            candidates.distinct(), "payload", "id", original=(F.min, "id")
        )
        revisits = original_ids.where("NOT id <=> original").select(
            struct("id", "payload").alias("page"), "original"
        )
        joined_df = keyed_df.join(scratch.stage(revisits, "revisits"), "page", "left")
        output_df = joined_df.select(
            col("id").cast("string"), "url", "html", col("original").cast("string")
        )
        scratch.stage(output_df.mapInArrow(write_partition, "file string"), "packages")
    (target / "_SUCCESS").make_marker()


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per indexed record in the ``.wacz`` and ``.zip`` files under ``folder``.

    ``file``, ``offset`` and ``length`` give the record's byte range. Filter by ``url`` or ``media_type`` before
    ``read_records`` to avoid fetching other records. A corrupt package fails the job with an error naming the file.
    """

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for entries in batched(_read_package_index(uri), 10_000):
                yield pa.RecordBatch.from_pylist(list(entries), _INDEX_SCHEMA)

    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files_df.select("path").mapInArrow(
        read_entries, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Range-read the records listed by ``read_index``: location, main headers, payload and base32 SHA-1 digest."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for locations, contents in chain.from_iterable(map(read_ranges, batches)):
            records = []
            for location, content in zip(locations.to_pylist(), contents):
                with _wrap_archive_errors(
                    f"{location['file']} at byte {location['offset']}"
                ):
                    records.append(location | parse_record(content))
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    ranges = partition_byte_ranges(
        index.select("file", "offset", "length"), "record_ranges"
    )
    return ranges.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the records with payloads dropped and their full ``payload_bytes`` and ``payload_digest`` populated.

    Revisits take both values from the referenced record, and ``refers_to_page`` is set to its page id. All three
    columns are null if the referenced record is missing from ``records``.
    """
    metadata_df = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    summaries = stage(metadata_df, "record_summaries")
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    non_revisits = summaries.where(~is_revisit)
    originals = non_revisits.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min(
            struct(
                "payload_bytes",
                "payload_digest",
                col("page_id").alias("refers_to_page"),
            )
        ).alias("original")
    )
    revisits = summaries.where(is_revisit).drop("payload_bytes", "payload_digest")
    lookup_df = originals.where("refers_to_record IS NOT NULL").select(
        "refers_to_record", "original.*"
    )
    return non_revisits.unionByName(
        lookup_join(revisits, lookup_df, ["refers_to_record"]), allowMissingColumns=True
    )


def _write_package(uri: str, records: Iterable[Record]) -> None:
    index = []
    pages = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]
    resources = []

    def iter_warc_blocks() -> Iterator[bytes]:
        offset = 0
        for record in records:
            index.append(record.index_line(_WARC_NAME, offset))
            pages.append({"url": record.url, "ts": record.captured_at.isoformat()})
            offset += len(record.content)
            yield record.content

    with published(uri) as stream, zipfile.ZipFile(stream, "w") as package:

        def write_member(path: str, blocks: Iterable[bytes]) -> None:
            digest = hashlib.sha256()
            with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
                for block in blocks:
                    digest.update(block)
                    member.write(block)
            metadata = {
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": package.getinfo(path).file_size,
            }
            resources.append(
                {"name": posixpath.basename(path), "path": path, **metadata}
            )

        write_member(f"archive/{_WARC_NAME}", iter_warc_blocks())
        write_member("indexes/index.cdxj", (line.encode() for line in sorted(index)))
        write_member(
            "pages/pages.jsonl", (f"{json.dumps(page)}\n".encode() for page in pages)
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        write_member("datapackage.json", [json.dumps(manifest).encode()])


def _read_package_index(uri: str) -> Iterator[dict]:
    with _wrap_archive_errors(uri), open_file(uri) as file:
        members = read_directory(file)
        warcs = {
            posixpath.basename(info.name): info
            for info in members
            if info.name.endswith((".warc", ".warc.gz"))
        }
        indexes = [
            info
            for info in members
            if info.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
        ]
        if warcs and not indexes:
            raise BadArchive("it has no CDXJ index")
        if compressed_names := [
            warc.name for warc in warcs.values() if warc.method != STORED
        ]:
            raise BadArchive(
                f"{compressed_names[0]} is compressed as a whole, so its records cannot be range-read"
            )
        data_offsets = {name: warc.data_offset(file) for name, warc in warcs.items()}
        for index in indexes:
            for entry in parse_index_entries(
                index.blocks(file), index.name.endswith(".gz")
            ):
                name, offset, length = (
                    posixpath.basename(entry["filename"]),
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                if (
                    name not in warcs
                    or not 0 <= offset < offset + length <= warcs[name].stored_bytes
                ):
                    raise BadArchive(f"its index points outside {name}")
                location = {
                    "file": uri,
                    "offset": data_offsets[name] + offset,
                    "length": length,
                }
                yield location | {
                    "url": entry.get("url"),
                    "media_type": entry.get("mime"),
                }


@contextmanager
def _wrap_archive_errors(place: str) -> Iterator[None]:
    try:
        yield
    except (ValueError, KeyError, zlib.error) as error:
        raise BadArchive(f"Cannot read {place}: {error}") from error
