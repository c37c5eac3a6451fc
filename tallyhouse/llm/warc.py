"""Write pages to deterministic, sharded WARC archives and read them back.

Tasks write through ``pyarrow.fs``, so the output path must be accessible through it from every executor:
a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import MAX_SLICE_BYTES, split_by_bytes
from tallyhouse.llm.frames import uniform, sanitize_text
from tallyhouse.llm.warc_format import (
    CorruptArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sinks import files
from tallyhouse.sinks.scratch import Scratch

MANIFEST = "manifest"

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)

_HEADER_BYTES = 500
_MIN_SHARD_BYTES = 1 << 20
_SAMPLES_PER_SHARD = 32
_READ_CHUNK_BYTES = 64 << 10


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    max_file_bytes: int = 1 << 30,
    max_shard_bytes: int = 4 << 30,
    min_shards: int = 24,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row, and return the file manifest.

    Records are sorted by id and range-partitioned into shards of about ``max_shard_bytes`` uncompressed, or
    into ``min_shards`` smaller shards. One task writes each shard and rolls over to a new file before
    exceeding ``max_file_bytes``; an oversized record gets its own file. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest id is written as a response, the rest as revisits.

    Files are renamed into place once complete, and the manifest commits the archive, so failed tasks and
    runs are safe to retry. Raises ``FileExistsError`` if ``path`` already contains a manifest.

    Null html becomes an empty payload. Spaces and control characters in URLs are percent-encoded. A row with
    a null id is always a response. Rows are deduplicated on all three columns, other columns are ignored,
    and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{path}/{MANIFEST}"):
        raise FileExistsError(f"{path} already holds an archive")
    location = _resolve_arrow_location(spark, path)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_by_bytes(batches) for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_shard(
                location,
                shard,
                _serialize_records(shard_rows, date),
                max_file_bytes,
                date,
            )
            yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

    payload = sanitize_text("html").cast("binary")
    records = (
        pages.select(
            F.col("page_id").cast("bigint"),
            F.make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
        )
        .withColumn("digest", F.unhex(F.sha2("payload", 256)))
        .withColumn("position", F.coalesce("page_id", F.xxhash64("url", "digest")))
    )
    with Scratch(spark, "archive-index") as scratch:
        index = scratch.keep(
            records.withColumn("bytes", F.length("payload")).drop("payload")
        )
        bounds = _compute_shard_bounds(index, max_shard_bytes, min_shards)
        # Union in a marker row per revisit, sorted just before its page, so payloads are shuffled only once.
        sorted_records = (
            records.unionByName(
                _find_revisits(index, min_revisit_bytes, scratch),
                allowMissingColumns=True,
            )
            .withColumn("shard", _bisect_right(F.col("position"), bounds))
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions(
                "shard", "position", "digest", F.col("original").isNull(), "url"
            )
        )
        staging_dir = files.UniqueFolder(spark, path, f"_{MANIFEST}")
        sorted_records.mapInArrow(
            write_shards, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.json(staging_dir.path)
    files.rename(spark, staging_dir.path, f"{path}/{MANIFEST}")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed archive's manifest: one row per ``file`` with its ``records``, ``bytes`` and ``sha256``."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{path}/{MANIFEST}"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all page records from the files in the manifest, ignoring other files and failing on corruption.

    A revisit has a null ``payload``, but its ``payload_bytes`` and ``payload_digest`` match the page
    in ``refers_to``. ``file`` and ``offset`` locate a record for random access.
    """
    location = _resolve_arrow_location(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for record in read_pages(_read_verified_chunks(location, entry)):
                buffer.append(record | {"file": entry["file"]})
                buffer_bytes += _HEADER_BYTES + record["payload_bytes"]
                if buffer_bytes >= MAX_SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    manifest = read_manifest(spark, path)
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct ``page_id``, ``url`` and ``html`` from archive records, resolving revisits to their payloads."""
    responses = records.where("record_type = 'response'").select(
        "page_id", "url", "payload_digest", "payload"
    )
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "url", "payload_digest"
    )
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    resolved = lookup_join(revisits, payloads, ["payload_digest"], row_id="page_id")
    return responses.unionByName(resolved).select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _find_revisits(index: DataFrame, min_bytes: int, scratch: Scratch) -> DataFrame:
    eligible = index.where((F.col("bytes") >= min_bytes) & F.col("page_id").isNotNull())
    first_page = F.min(F.struct("page_id", "url"))
    originals = eligible.groupBy("digest").agg(
        first_page.alias("original"), F.count("*").alias("n")
    )
    duplicates = lookup_join(
        eligible,
        scratch.keep(originals.where("n > 1")),
        ["digest"],
        row_id="page_id",
        how="inner",
    )
    return duplicates.where("page_id > original.page_id").select(
        "position", "digest", "original"
    )


def _compute_shard_bounds(
    index: DataFrame, max_shard_bytes: int, min_shards: int
) -> np.ndarray:
    """Compute the lower bound of each shard after the first from a size-weighted sample.

    Sampling on a hash of the position is deterministic, unlike Spark's built-in range partitioning.
    """
    size = F.col("bytes") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(size)).first()[0] or 0
    shard_bytes = min(max_shard_bytes, max(total_bytes / min_shards, _MIN_SHARD_BYTES))
    sample = (
        index.where(uniform("position") < size * (_SAMPLES_PER_SHARD / shard_bytes))
        .select("position")
        .distinct()
    )
    return np.sort(sample.toArrow()["position"].to_numpy())[
        _SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD
    ]


def _bisect_right(value: Column, bounds: np.ndarray) -> Column:
    """Count the sorted bounds less than or equal to ``value`` using binary search."""
    strides = F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])
    bounds_col = F.lit(bounds.astype(np.int64))
    return F.aggregate(
        strides,
        F.lit(0),
        lambda n, stride: F.when(
            F.get(bounds_col, n + stride - 1) <= value, n + stride
        ).otherwise(n),
    )


def _serialize_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    for _, payload_rows in groupby(rows, itemgetter("position", "digest")):
        original = None
        for (revisit_marker, url), duplicates in groupby(
            payload_rows, itemgetter("original", "url")
        ):
            if revisit_marker:
                original = revisit_marker
            else:
                page = next(duplicates)
                yield build_page_record(
                    page["page_id"], url, page["payload"], original, date
                )


def _write_shard(
    location: str, shard: int, records: Iterator[bytes], max_bytes: int, date: str
) -> Iterator[dict]:
    """Write one shard and yield a manifest entry for each file."""
    fs, directory = FileSystem.from_uri(location)
    fs.create_dir(directory)
    file_index, record = 0, next(records, None)
    while record is not None:
        stem = f"pages-{shard:06d}-{file_index:04d}"
        temp_path = f"{directory}/_{stem}-{uuid4().hex}.open"
        warcinfo = build_warcinfo_record(stem, date)
        digest = sha256(warcinfo)
        size = len(warcinfo)
        count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=MAX_SLICE_BYTES
        ) as stream:
            stream.write(warcinfo)
            while record is not None and (
                count == 0 or size + len(record) <= max_bytes
            ):
                stream.write(record)
                digest.update(record)
                size, count, record = size + len(record), count + 1, next(records, None)

        # File names are content-addressed, so an existing file is identical output from another attempt.
        name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
        if fs.get_file_info(f"{directory}/{name}").type == FileType.NotFound:
            fs.move(temp_path, f"{directory}/{name}")
        else:
            fs.delete_file(temp_path)
        yield {
            "file": name,
            "records": count,
            "bytes": size,
            "sha256": digest.hexdigest(),
        }
        file_index += 1


def _read_verified_chunks(location: str, entry: dict) -> Iterator[bytes]:
    fs, directory = FileSystem.from_uri(location)
    digest = sha256()
    with fs.open_input_stream(
        f"{directory}/{entry['file']}", compression=None, buffer_size=MAX_SLICE_BYTES
    ) as stream:
        while chunk := stream.read(_READ_CHUNK_BYTES):
            digest.update(chunk)
            yield chunk
    if digest.hexdigest() != entry["sha256"]:
        raise CorruptArchiveError(f"{entry['file']} doesn't match the manifest")


def _resolve_arrow_location(spark: SparkSession, path: str) -> str:
    """Qualify the path as Spark would and convert it to a ``pyarrow.fs`` URI."""
    scheme, _, rest = files.qualify_path(spark, path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"
