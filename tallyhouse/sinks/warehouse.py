"""The directory layout of a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sinks.day_table import DayPartitionedTable
from tallyhouse.sinks.receipts import LoadReceiptStore
from tallyhouse.sinks.releases import Draft, Release, ReleaseStore
from tallyhouse.sinks.run_log import RunLog
from tallyhouse.sinks.scratch import Scratch, scratch_scope


@dataclass(frozen=True)
class Fact:
    """The name and schema of a date-partitioned fact table."""

    name: str
    schema: StructType


@dataclass(frozen=True)
class Warehouse:
    """A directory holding dimensions, facts and the run log, on storage shared by all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def throwaway(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse under the session's checkpoint directory, for a one-off run."""
        return cls(spark, Scratch(spark, "warehouse").path)

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, f"{self.root}/etl_log")

    @property
    def dimensions(self) -> ReleaseStore:
        """The release store for the dimension tables."""
        return self.store("dimensions")

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension from the latest release, including any inferred members."""
        return with_placeholders(self.dimensions.latest(), name)

    def fact(self, fact: Fact) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, f"{self.root}/{fact.name}", fact.schema)

    def receipts(self, fact: Fact) -> LoadReceiptStore:
        return LoadReceiptStore(self.spark, f"{self.root}/receipts/{fact.name}")

    def store(self, name: str) -> ReleaseStore:
        """Return the release store for a group of tables that are loaded together."""
        return ReleaseStore(self.spark, f"{self.root}/{name}")

    def table(self, name: str) -> DataFrame:
        """Read the latest published version of a table that has its own release store."""
        return self.store(name).latest().read(name)

    def update(
        self, name: str, transform: Callable[[DataFrame | None], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to a table that has its own release store, and publish the result.

        ``transform`` receives the current rows, or None on the first load.
        """
        with Draft(self.store(name).latest()) as draft, scratch_scope():
            draft.write(name, transform(draft.base.read_live(name)))
            return draft.publish().read(name)


def placeholder_table_name(name: str) -> str:
    """Return the table name for a dimension's inferred members, stored apart from the versions that loads merge."""
    return f"{name}_inferred"


def with_placeholders(release: Release, name: str) -> DataFrame:
    """Read a dimension's versions. If it has an inferred-member table, union those rows, flagged ``is_inferred``."""
    versions_df = release.read(name)
    if placeholder_table_name(name) not in release.tables:
        return versions_df
    inferred_df = (
        release.read(placeholder_table_name(name))
        .drop("fact_rows")
        .withColumn("is_inferred", F.lit(True))
    )
    return versions_df.withColumn("is_inferred", F.lit(False)).unionByName(
        inferred_df, allowMissingColumns=True
    )
