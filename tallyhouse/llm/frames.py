"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import estimate_size_bytes

MAX_BROADCAST_IDS = 2_000_000
"""Maximum number of ids to broadcast, about 64 MB as a hash table."""

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_TEXT_BATCH_BYTES = 4 << 20
_LEAST_TASK_BYTES = 256 << 10
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of ``value``."""
    return F.struct(
        F.xxhash64(F.lit(1), value).alias("high"),
        F.xxhash64(F.lit(2), value).alias("low"),
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, key: str, limit: int, total: int) -> DataFrame:
    """Sample at most ``limit`` of ``total`` rows, taking the lowest ``key`` hashes. For model fitting only."""
    sample_hash = uniform(F.lit("sample"), key)
    return (
        rows.filter(sample_hash < 2 * limit / max(total, 1))
        .orderBy(sample_hash)
        .limit(limit)
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its scan to use every core. Larger inputs aren't shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    partitions = min(cores, size_bytes // _LEAST_TASK_BYTES)
    return (
        rows.repartition(partitions)
        if partitions > 1 and size_bytes < cores * _SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


def prepare_for_python_udf(texts: DataFrame) -> DataFrame:
    """Repartition small inputs, and set ``BATCH_SETTING`` to a few megabytes unless the session already sets it.

    With Spark's default, each task holds several copies of a batch of up to 64 MB outside the executor heap.
    """
    if texts.sparkSession.conf.get(BATCH_SETTING, None) is None:
        texts.sparkSession.conf.set(BATCH_SETTING, _TEXT_BATCH_BYTES)
    return repartition_if_small(texts)


def filter_by_ids(
    rows: DataFrame, join_key: str, ids: DataFrame, how: str
) -> DataFrame:
    """Semi join or anti join wide rows against the ``id`` column of a materialized DataFrame.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling the wide rows.
    """
    lookup = ids.select(F.col("id").alias("listed_id"))
    hinted = F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_IDS else lookup
    return rows.join(hinted, rows[join_key] == lookup["listed_id"], how)
