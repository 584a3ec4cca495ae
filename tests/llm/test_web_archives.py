import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from reelstar.llm import zip_directory
from reelstar.llm.files import published
from reelstar.llm.queries import archived_pages
from reelstar.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from reelstar.llm.zip_directory import BadArchive, read_directory
from tests.llm.plain import generate_text, with_conflicting_columns
from tests.support import make_dataframe, sort_rows, rows

SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to_page",
)


def pages(spark, values):
    return with_conflicting_columns(
        make_dataframe(spark, "page_id long, url string, html string", values)
    )


def get_payload_size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_zip_archive(
    members: dict[str, tuple[bytes, int]], comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (content, compression) in members.items():
            archive.writestr(name, content, compression)
    return buffer.getvalue()


def build_third_party_package(warc_compression: int = zipfile.ZIP_STORED) -> bytes:
    """Simulate a third-party WACZ package with a non-gzipped WARC file and a deflated multi-member gzip index."""
    records = [
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n 3\r\n\r\n%s\r\n\r\n"
        % x
        for x in (b"one", b"two")
    ]
    record_size = len(records[0])
    index_entries = [
        {
            "url": f"u{n}",
            "filename": "a.warc",
            "offset": str(n * record_size),
            "length": str(record_size),
        }
        for n in (0, 1)
    ]
    lines = [
        "!meta 0 {}\n",
        *(f"key 2024 {json.dumps(entry)}\n" for entry in index_entries),
    ]
    index = b"".join(gzip.compress(line.encode()) for line in lines)
    return build_zip_archive(
        {
            "indexes/a.cdx.gz": (index, zipfile.ZIP_DEFLATED),
            "archive/a.warc": (b"".join(records), warc_compression),
        }
    )


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + bytes(30)])
def test_read_directory_locates_all_zip_members(monkeypatch, zip64, comment):
    monkeypatch.setattr(zip_directory, "BLOCK_BYTES", 100)
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    members = {
        "a": (b"x" * 500, 0),
        "é/b": (generate_text(1, 200).encode(), 8),
        "small": (b"y", 0),
        "empty": (b"", 0),
    }
    content = build_zip_archive(members, comment)
    reader = pa.BufferReader(content)
    assert (b"PK\x06\x06" in content) == zip64
    assert {
        member.name: (b"".join(member.blocks(reader)), member.method)
        for member in read_directory(reader)
    } == members


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"not a zip" * 9,
        build_zip_archive({"a": (b"x", 0)})[:-1],
        build_zip_archive({"a": (b"x", 0)})[9:],
    ],
)
def test_read_directory_rejects_corrupt_archive(content):
    with pytest.raises(BadArchive):
        read_directory(pa.BufferReader(content))


def test_reads_third_party_package_using_its_index(spark, tmp_path):
    (tmp_path / "foreign.zip").write_bytes(build_third_party_package())
    (tmp_path / "nothing.wacz").write_bytes(build_zip_archive({}))
    index_df = read_index(spark, str(tmp_path))
    assert rows(
        read_records(index_df.where("url = 'u1'")), "record_type", "payload"
    ) == [("resource", b"two")]


def test_deflated_warc_raises_error_with_filename(spark, tmp_path):
    (tmp_path / "packed.wacz").write_bytes(
        build_third_party_package(zipfile.ZIP_DEFLATED)
    )
    with pytest.raises(Exception, match="packed.wacz: archive/a.warc is compressed"):
        read_index(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_html = generate_text(1, 400_000)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\r\n"
    input_rows = [
        (3, "http://a/x y\r\nWARC-Type: z", warc_like_html),
        (1, None, warc_like_html),
        (1, None, warc_like_html),
        (None, "!", warc_like_html),
    ]
    input_rows += [
        (5, "", None),
        (4, "u", ""),
        (6, "u", long_html),
        (None, None, "alone"),
    ]
    output_dir = tmp_path / "with space"
    write_archives(
        pages(spark, input_rows).coalesce(2), str(output_dir), records_per_package=3
    )
    records_df = read_records(read_index(spark, str(output_dir)))
    assert rows(resolve_revisits(records_df), *SUMMARY_COLUMNS) == sort_rows(
        [
            *[("1", *get_payload_size_and_digest(warc_like_html), "response", None)]
            * 2,
            ("3", *get_payload_size_and_digest(warc_like_html), "revisit", "1"),
            (None, *get_payload_size_and_digest(warc_like_html), "revisit", "1"),
            ("4", *get_payload_size_and_digest(""), "response", None),
            ("5", *get_payload_size_and_digest(""), "revisit", "4"),
            ("6", *get_payload_size_and_digest(long_html), "response", None),
            (None, *get_payload_size_and_digest("alone"), "response", None),
        ]
    )
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            assert len(package.read("indexes/index.cdxj").splitlines()) <= 3
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(package.read(resource["path"])).hexdigest()
                )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    write_archives(
        pages(spark, [(1, "u", "a"), (2, "u", "a"), (3, "u", "é"), (4, "u", "é")]),
        output_dir,
        min_revisit_bytes=2,
    )
    assert rows(read_records(read_index(spark, output_dir)), "page_id", "payload") == [
        ("1", b"a"),
        ("2", b"a"),
        ("3", "é".encode()),
        ("4", None),
    ]


def test_empty_input_writes_no_records_and_overwrite_is_rejected(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    write_archives(pages(spark, []), output_dir)
    assert rows(resolve_revisits(read_records(read_index(spark, output_dir)))) == []
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), output_dir)


def test_publish_is_atomic_on_failure_and_idempotent_on_retry(tmp_path):
    with pytest.raises(KeyboardInterrupt), published(f"file:{tmp_path}/part") as stream:
        stream.write(b"half")
        raise KeyboardInterrupt
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with published(f"file:{tmp_path}/part") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]


def test_archived_pages_matches_reference_on_sample_data(spark, sample_dir, sample):
    input_rows = sorted(sample("pages", "page_id", "html"))
    first_id_by_html = {html: page_id for page_id, html in reversed(input_rows)}
    assert rows(archived_pages(spark, sample_dir)) == [
        (
            page_id,
            *get_payload_size_and_digest(html),
            *(
                ("response", None)
                if first_id_by_html[html] == page_id
                else ("revisit", first_id_by_html[html])
            ),
        )
        for page_id, html in input_rows
    ]
