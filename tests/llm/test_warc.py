from __future__ import annotations

import gzip
import random
import re
import zlib
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyhouse.llm.warc import (
    read_archives,
    read_manifest,
    restore_pages,
    write_archives,
)
from tallyhouse.llm.warc_format import (
    CorruptArchiveError,
    build_page_record,
    read_pages,
)
from tallyhouse.operators.frames import create_local_df
from tallyhouse.sinks import files
from tests.support import sort_rows, rows

SCHEMA = "page_id bigint, url string, html string"
SMALL_FILES = {"max_file_bytes": 8000, "max_shard_bytes": 60_000}
LONG = "<p>\r\n\r\nWARC/1.1\r\n" * 20
JUST_LONG = "é" * 50
JUST_SHORT = "x" * 99

EDGE_CASE_PAGES = [
    (-5, "http://a/first", LONG),
    (1000, "http://a/again", LONG),
    (1000, "http://a/again", LONG),
    (1001, None, JUST_LONG),
    (1002, "http://a/ü", JUST_LONG),
    (1003, "", JUST_SHORT),
    (1004, "http://a/", JUST_SHORT),
    (1005, "http://a/", None),
    (1006, "http://a/", ""),
    (1007, "http://a/huge", random.Random(0).randbytes(1_500_000).hex()),
    (None, "http://a/no-id", LONG),
]
PAGES = EDGE_CASE_PAGES + [
    (i, f"http://b/{i}", LONG if i % 3 else random.Random(i).randbytes(400).hex())
    for i in range(300)
]


def read_archive_bytes(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "with a blank")
    conflicting_columns = {
        name: F.lit(1)
        for name in ("payload", "digest", "position", "shard", "original")
    }
    write_archives(
        create_local_df(spark, PAGES, SCHEMA).withColumns(conflicting_columns),
        archive_dir,
        **SMALL_FILES,
    )
    return archive_dir


def test_pages_round_trip(spark, folder):
    expected = sort_rows({(page_id, url, html or "") for page_id, url, html in PAGES})
    assert rows(restore_pages(read_archives(spark, folder))) == expected


def test_long_duplicate_payloads_become_revisit_records_referencing_lowest_id(
    spark, folder
):
    records_df = read_archives(spark, folder).filter(
        "page_id NOT BETWEEN 0 AND 999 OR page_id IS NULL"
    )
    revisit_targets = {1000: -5, 1002: 1001}
    assert rows(
        records_df,
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    ) == sort_rows(
        (
            page_id,
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
            len(data),
            sha256(data).hexdigest(),
        )
        for page_id, data in {
            (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
        }
    )


def test_files_are_range_partitioned_by_id_and_roll_over_at_size_limit(spark, folder):
    manifest = rows(read_manifest(spark, folder))
    archives = read_archive_bytes(folder)
    assert [(name, size, digest) for name, _, size, digest in manifest] == [
        (name, len(data), sha256(data).hexdigest()) for name, data in archives.items()
    ]
    assert all(
        size <= SMALL_FILES["max_file_bytes"] or num_records == 1
        for _, num_records, size, _ in manifest
    )
    assert len(archives) > len({name.split("-")[1] for name in archives}) > 2

    locations = rows(
        read_archives(spark, folder).dropna(subset="page_id"),
        "file",
        "offset",
        "page_id",
    )
    assert [page_id for _, _, page_id in locations] == sorted(
        page_id for _, _, page_id in locations
    )
    name, offset, page_id = locations[100]
    assert b"\r\nPage-ID: %d\r\n" % page_id in zlib.decompressobj(31).decompress(
        archives[name][offset:]
    )


def test_records_are_well_formed_when_parsed_independently(folder):
    data = gzip.decompress(b"".join(read_archive_bytes(folder).values()))
    headers = []
    while data:
        raw_header, data = data.split(b"\r\n\r\n", 1)
        assert raw_header.startswith(b"WARC/1.1\r\n")
        headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode())))
        length = int(headers[-1]["Content-Length"])
        assert (
            headers[-1]["WARC-Block-Digest"]
            == f"sha256:{sha256(data[:length]).hexdigest()}"
        )
        assert data[length : length + 4] == b"\r\n\r\n"
        data = data[length + 4 :]

    record_types = {fields["WARC-Record-ID"]: fields["WARC-Type"] for fields in headers}
    assert len(record_types) == len(headers)
    assert {
        record_types[fields["WARC-Refers-To"]]
        for fields in headers
        if fields["WARC-Type"] == "revisit"
    } == {"response"}


def test_retry_after_failed_write_produces_identical_bytes(
    cluster_like_spark, folder, tmp_path, monkeypatch
):
    def fail_rename(*args):
        raise OSError("power cut")

    shuffled_df = create_local_df(cluster_like_spark, PAGES[::-1], SCHEMA).repartition(
        5
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "rename", fail_rename)
        write_archives(shuffled_df, str(tmp_path), **SMALL_FILES)
    assert not (tmp_path / "manifest").exists()

    write_archives(shuffled_df, str(tmp_path), **SMALL_FILES)
    assert read_archive_bytes(tmp_path) == read_archive_bytes(folder) and not list(
        tmp_path.glob("*.open")
    )
    with pytest.raises(FileExistsError):
        write_archives(shuffled_df, str(tmp_path))


def test_reads_only_files_in_manifest_and_detects_corruption(spark, tmp_path):
    write_archives(create_local_df(spark, EDGE_CASE_PAGES[:1], SCHEMA), str(tmp_path))
    ((name, data),) = read_archive_bytes(tmp_path).items()
    (tmp_path / "stray.warc.gz").write_bytes(data)
    assert read_archives(spark, str(tmp_path)).count() == 1

    # Simulate corruption: the records are valid, but the file differs from the committed version.
    (tmp_path / name).write_bytes(data * 2)
    with pytest.raises(PythonException, match="doesn't match the manifest"):
        read_archives(spark, str(tmp_path)).collect()
    with pytest.raises(CorruptArchiveError, match="cut short"):
        list(read_pages([data[:-5]]))


def test_escapes_url_to_prevent_header_injection():
    record = build_page_record(
        1, "http://a/\r\nWARC-Type: revisit", b"", None, "2025-01-01T00:00:00Z"
    )
    (page,) = read_pages(bytes([value]) for value in record)
    assert (page["record_type"], page["url"]) == (
        "response",
        "http://a/%0D%0AWARC-Type:%20revisit",
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert rows(write_archives(create_local_df(spark, [], SCHEMA), str(tmp_path))) == []
    assert rows(read_archives(spark, str(tmp_path))) == []
