"""Blocked comparison of rows within index cells, with bounded task sizes even for large or heavily probed cells.

Rows have an ``id``, a ``cell`` and an ``is_visitor`` flag that marks probe rows. A row is a member of one
cell and may probe others. Skewed cells are split into member partitions (``piece``) and probe partitions
(``lane``), and each combination of the two forms a block. A task holds one block's members in memory at a
time and streams the probe rows against them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import split_by_key
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sinks.scratch import Scratch

BlockSearch = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]
"""A function that takes a block's members, sorted by ``id``, and its probe batches, and yields result batches."""

_BLOCK_KEY = ("cell", "piece", "lane")
_BLOCKS_PER_LANE = 4


def assign_member_partitions(
    rows: DataFrame, row_weight: Column, max_weight: int, scratch: Scratch
) -> DataFrame:
    """Add a ``piece`` salt column that limits each block's total member weight to roughly ``max_weight``.

    Probe rows are replicated to every member partition.
    """
    return _salt_and_replicate(
        rows, ["cell"], "piece", ~F.col("is_visitor"), row_weight / max_weight, scratch
    )


def assign_probe_partitions(
    rows: DataFrame, row_weight: Column, max_weight: int, scratch: Scratch
) -> DataFrame:
    """Add a ``lane`` salt column that limits each block's total probe weight to a small multiple of ``max_weight``.

    Member rows are replicated to every probe partition.
    """
    return _salt_and_replicate(
        rows,
        ["cell", "piece"],
        "lane",
        F.col("is_visitor"),
        row_weight / (_BLOCKS_PER_LANE * max_weight),
        scratch,
    )


def _salt_and_replicate(
    rows: DataFrame,
    keys: list[str],
    salt_col: str,
    should_salt: Column,
    partition_fraction: Column,
    scratch: Scratch,
) -> DataFrame:
    salt_counts_df = (
        rows.filter(should_salt)
        .groupBy(keys)
        .agg(F.ceil(F.sum(partition_fraction)).alias("parts"))
    )
    skewed_keys_df, num_skewed_keys = scratch.keep_counted(
        salt_counts_df.filter("parts > 1")
    )
    if num_skewed_keys == 0:
        return rows.withColumn(salt_col, F.lit(0))
    num_salts = F.coalesce("parts", F.lit(1))
    row_salt = F.array(F.pmod(F.xxhash64(F.lit(salt_col), "id"), num_salts))
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    joined_df = lookup_join(rows, skewed_keys_df, keys, row_id="id")
    return joined_df.withColumn(
        salt_col, F.explode(F.when(should_salt, row_salt).otherwise(all_salts))
    ).drop("parts")


def search_blocks(rows: DataFrame, search: BlockSearch, schema: str) -> DataFrame:
    """Run ``search`` on every block that has members."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_slices = split_by_key(batches, [*_BLOCK_KEY, "is_visitor"])
        for _, block in groupby(
            keyed_slices, key=lambda keyed_slice: keyed_slice[0][:-1]
        ):
            members, first_probes = [], []
            for (*_, is_probe), batch in block:
                if is_probe:
                    first_probes.append(batch)
                    break
                members.append(batch)
            if members:
                yield from search(
                    pa.concat_batches(members),
                    chain(first_probes, (batch for _, batch in block)),
                )

    sorted_df = rows.repartition(*_BLOCK_KEY).sortWithinPartitions(
        *_BLOCK_KEY, "is_visitor", "id"
    )
    return sorted_df.mapInArrow(search_partition, schema)
