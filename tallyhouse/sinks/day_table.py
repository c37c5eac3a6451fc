"""Parquet tables partitioned by ``date_id``, so that each day can be read or overwritten independently."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import create_empty_df
from tallyhouse.sinks import files
from tallyhouse.sinks.scratch import Scratch

_PARTITION_PREFIX = "date_id="
_MIN_ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class WriteResult:
    """The row count and affected partitions of a write."""

    rows: int
    date_ids: set[int]


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table with one partition per day. Writes commit only when all their tasks have succeeded."""

    spark: SparkSession
    path: str
    schema: StructType

    def days(self) -> set[int]:
        """Return the ``date_id`` of every partition, including cleared ones."""
        names = files.list_names(self.spark, self.path)
        return {int(name.removeprefix(_PARTITION_PREFIX)) for name in names}

    def read(self, date_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the table. If ``date_ids`` is given, list and read only the files in those partitions."""
        stored_ids = self.days()
        selected_ids = (
            stored_ids if date_ids is None else stored_ids.intersection(date_ids)
        )
        if not selected_ids:
            return create_empty_df(self.spark, self.schema)
        paths = (
            [self.path]
            if selected_ids == stored_ids
            else map(self._folder, sorted(selected_ids))
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def row_counts(self, date_ids: Iterable[int] | None = None) -> dict[int, int]:
        """Return the row count of each non-empty partition, read from the Parquet footers."""
        return dict(self.read(date_ids).groupBy("date_id").count().collect())

    def append(self, df: DataFrame) -> WriteResult:
        """Append the rows to their date partitions."""
        return self._write(self._by_day(df), "append")

    def replace_days(self, df: DataFrame, *, in_ranges: bool = False) -> WriteResult:
        """Overwrite only the partitions present in ``df``.

        Set ``in_ranges`` to skip the shuffle when ``df`` is already range-partitioned by date.
        """
        return self._write(df if in_ranges else self._by_day(df), "overwrite")

    def write_day(
        self, date_id: int, df: DataFrame, row_count: int, *, append: bool = False
    ) -> None:
        """Overwrite or append to one partition without a shuffle. No-op if the precomputed ``row_count`` is 0."""
        if row_count:
            self._write(
                df.coalesce(ceil(row_count / _MIN_ROWS_PER_FILE)),
                "append" if append else "overwrite",
            )

    @contextmanager
    def restored_on_error(self, date_id: int) -> Iterator[None]:
        """Roll back a partition if the block modifies it and then raises.

        Only an existing partition needs a backup. If the rollback also fails, the backup remains in the
        checkpoint directory.
        """
        backup = Scratch(self.spark, f"day-{date_id}")
        original_df = self.read([date_id])
        original_files = set(original_df.inputFiles())
        backup_df, row_count = (
            backup.keep_counted(original_df) if original_files else (None, 0)
        )
        try:
            yield
        except Exception:
            if set(self.read([date_id]).inputFiles()) != original_files:
                if row_count:
                    self._write(backup_df, "overwrite")
                else:
                    self.clear_day(date_id)
            backup.discard()
            raise
        backup.discard()

    def clear_day(self, date_id: int) -> None:
        """Truncate a partition, which a dynamic partition overwrite cannot do."""
        if date_id in self.days():
            empty_df = create_empty_df(self.spark, self.schema).drop("date_id")
            empty_df.write.mode("overwrite").parquet(self._folder(date_id))

    def _folder(self, date_id: int) -> str:
        return f"{self.path}/{_PARTITION_PREFIX}{date_id}"

    def _by_day(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and, unlike repartitioning, splits a large one.
        return df.selectExpr(*self.schema.names).hint("rebalance", "date_id")

    def _write(self, df: DataFrame, mode: str) -> WriteResult:
        metrics = Observation()
        conformed_df = df.selectExpr(*self.schema.names).to(self.schema)
        observed_df = conformed_df.observe(
            metrics, F.count("*").alias("rows"), F.collect_set("date_id").alias("days")
        )
        writer = observed_df.write.mode(mode).option(
            "partitionOverwriteMode", "dynamic"
        )
        # With the default attempt ID, an append would also commit leftover task output from a killed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy("date_id").parquet(self.path)
        return WriteResult(metrics.get["rows"], set(metrics.get["days"]))
