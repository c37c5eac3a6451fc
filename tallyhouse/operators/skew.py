"""Skew-aware joins for data where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle,
and never on the nullable side of an outer join. Most warehouse joins hit one of these two
limitations, so they detect hot keys from a sample and salt only those keys. Sampling affects only
partitioning; results are the same whichever keys it selects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

HOT_KEY_SETTING = "spark.tallyhouse.hotKeyRows"
"""Session config: a key with more rows than this is salted into buckets of about this size."""

DEFAULT_HOT_KEY_ROWS = 50_000

MAX_HOT_KEYS = 10_000
"""Maximum number of hot keys to broadcast. Any key beyond the limit has under 1/10,000 of the rows."""

_SPLITS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SPLIT = 50
_TYPICAL_ROW_BYTES = 32


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, and the number of salt buckets for each.

    ``row_id`` is a column that distinguishes rows with the same key. Data that may contain duplicates
    has no such column; it supports ``split``, but not ``scatter``.
    """

    keys: Sequence[str]
    row_id: str | None = None
    pieces: DataFrame | None = None

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], row_id: str | None = None
    ) -> HotKeys:
        """Estimate hot keys with one column-pruned scan. Skip the scan if the table is smaller than one bucket."""
        spark = df.sparkSession
        rows_per_bucket = int(
            spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        if estimate_size_bytes(df) < rows_per_bucket * _TYPICAL_ROW_BYTES:
            return cls(keys, row_id)

        # Unlike a random sample, a filter on the ID's hash is pushed down below deduplication.
        fraction = min(1.0, _SAMPLED_ROWS_PER_SPLIT / rows_per_bucket)
        sample = (
            df.filter(F.hash(row_id) < (2 * fraction - 1) * 2**31)
            if row_id
            else df.sample(fraction, seed=0)
        )
        # Far more buckets than tasks would not reduce skew further, only replicate more rows on the other side.
        max_buckets = _SPLITS_PER_PARTITION * spark._jconf.numShufflePartitions()
        hot_keys_df = (
            sample.groupBy(F.struct(*keys).alias("_hot_key"))
            .agg(F.ceil(F.count("*") / (fraction * rows_per_bucket)).alias("_pieces"))
            .filter(F.col("_pieces") > 1)
            .orderBy(F.desc("_pieces"))
            .limit(MAX_HOT_KEYS)
            .withColumn("_pieces", F.least("_pieces", F.lit(max_buckets)))
        )
        bucket_counts = dict(
            hot_keys_df.select(F.to_json("_hot_key"), "_pieces").collect()
        )
        if not bucket_counts:
            return cls(keys, row_id)
        # Embed the list as a plan literal so that both sides of a join and all task retries see the same keys.
        json_entries = ",".join(
            f'{{"_hot_key": {key}, "_pieces": {count}}}'
            for key, count in bucket_counts.items()
        )
        hot_key_rows = F.inline(
            F.from_json(F.lit(f"[{json_entries}]"), ArrayType(hot_keys_df.schema))
        )
        return cls(
            keys,
            row_id,
            F.broadcast(spark.range(1, numPartitions=1).select(hot_key_rows)),
        )

    def __bool__(self) -> bool:
        return self.pieces is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows with hot keys and the remaining rows."""
        return self._match(df, "left_semi"), self._match(df, "left_anti")

    def scatter(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Assign each hot-key row to one salt bucket, numbered from 1. Other rows get salt 0."""
        if not self:
            return df.withColumn(salt_column, F.lit(0))
        salt = F.coalesce(F.pmod(F.xxhash64(self.row_id), "_pieces") + 1, F.lit(0))
        return self._match(df, "left").select(*df.columns, salt.alias(salt_column))

    def replicate(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each hot-key row to all of its salt buckets. Other rows, and null keys, get salt 0."""
        if not self:
            return df.withColumn(salt_column, F.lit(0))
        keys_not_null = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in self.keys))
        salts = F.coalesce(
            F.when(keys_not_null, F.sequence(F.lit(1), "_pieces")), F.array(F.lit(0))
        )
        return self._match(df, "left").select(
            *df.columns, F.explode(salts).alias(salt_column)
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str,
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` to a lookup table with few rows per key, salting these hot keys."""
        if not self:
            return _equi_join(df, lookup_df, self.keys, how, condition)
        df = self.scatter(df, "_salt")
        lookup_df = self.replicate(lookup_df, "_salt")
        return _equi_join(df, lookup_df, [*self.keys, "_salt"], how, condition).drop(
            "_salt"
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        # Struct comparison is null-safe, so a null key can also be hot.
        return df.join(self.pieces, F.struct(*self.keys) == F.col("_hot_key"), how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    row_id: str,
    how: str = "left",
    condition: Column | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. Supports inner, left, semi and anti joins.

    A lookup within the session's broadcast threshold is left for Spark to broadcast. A larger one is
    shuffled, with the hot keys of ``df`` salted. In a chain of joins, pass the chain's first
    table as ``sample_from``, so that sampling doesn't run the earlier joins.
    """
    if fits_broadcast(lookup_df):
        return _equi_join(df, lookup_df, join_keys, how, condition)
    hot_keys = HotKeys.find(
        df if sample_from is None else sample_from, join_keys, row_id
    )
    return hot_keys.join(df, lookup_df, how, condition)


def fan_out_join(
    left: DataFrame, right: DataFrame, left_hot_keys: HotKeys, right_hot_keys: HotKeys
) -> DataFrame:
    """Left join with salting for keys that are hot on either or both sides."""
    if not right_hot_keys:
        return left_hot_keys.join(left, right, "left")
    left = right_hot_keys.replicate(
        left_hot_keys.scatter(left, "_left_salt"), "_right_salt"
    )
    right = left_hot_keys.replicate(
        right_hot_keys.scatter(right, "_right_salt"), "_left_salt"
    )
    salted_keys = [*left_hot_keys.keys, "_left_salt", "_right_salt"]
    joined = _equi_join(
        left, right.withColumn("_matched", F.lit(True)), salted_keys, "left"
    )
    # A key that is hot on the right matches in at least one bucket, so drop its unmatched replicas.
    should_keep = F.col("_matched") | (F.col("_right_salt") == 0)
    return joined.filter(should_keep).drop("_left_salt", "_right_salt", "_matched")


def deduplicate_if_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates ahead of a deduplicating window over ``keys``, but only if a key is hot.

    Otherwise the window removes the duplicates itself, which saves a shuffle.
    """
    return df.distinct() if HotKeys.find(df, keys) else df


def distinct_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that match ``keys_df`` on all of the latter's columns.

    Rows are filtered first, so they are shuffled at most once. Only heavily duplicated keys are
    deduplicated before the join, which avoids a skewed partition in its shuffle.
    """
    if not fits_broadcast(keys_df) and (hot_keys := HotKeys.find(df, keys_df.columns)):
        skewed_df, remaining_df = hot_keys.split(df)
        df = skewed_df.distinct().unionByName(remaining_df)
    return df.join(keys_df, keys_df.columns, "left_semi").select(df.columns).distinct()


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop unmatched rows before any shuffle if only ``keys_df`` can be broadcast; otherwise keep all rows."""
    if fits_broadcast(keys_df) and not fits_broadcast(df):
        return df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
    return df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= threshold


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join with an optional extra condition, keeping only the key columns of ``left``."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        conditions.append(condition)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
