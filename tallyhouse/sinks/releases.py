"""Atomic publishing of multiple Parquet tables.

Plain Parquet has no updates or transactions, and overwriting a directory that the same plan reads
loses its data. A load therefore writes to a new directory and commits by creating a small numbered
manifest that lists the directories of each table. Readers use the latest manifest::

    <root>/published/00000002.json
    <root>/data/load-<id>/<table>/settled=false/   mutable rows that the next load replaces
    <root>/data/load-<id>/<table>/settled=true/    immutable rows that no later load reads or rewrites
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import ConcurrentLoadError
from tallyhouse.operators.frames import create_empty_df
from tallyhouse.sinks import files


@dataclass(frozen=True)
class TableFolders:
    """A table's manifest entry: its JSON schema and its row counts by directory, relative to the store's root."""

    schema: dict[str, Any]
    live: dict[str, int]
    settled: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Release:
    """A snapshot of the tables after one load. Release 0 has no tables and precedes the first load."""

    store: ReleaseStore
    number: int = 0
    base_number: int = 0
    notes: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, TableFolders] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read all rows of the table."""
        if name not in self.tables:
            raise KeyError(f"No table {name} has been published in {self.store.root}")
        return self.read_folders(name, self.folders(name))

    def read_live(self, name: str) -> DataFrame | None:
        """Read the table's mutable rows, or return None if it was never written."""
        return (
            self.read_folders(name, self.tables[name].live)
            if name in self.tables
            else None
        )

    def folders(self, name: str) -> dict[str, int]:
        """Return the table's row counts by directory, or an empty dict if it was never written."""
        return (
            self.tables[name].settled | self.tables[name].live
            if name in self.tables
            else {}
        )

    def base(self) -> Release:
        """Return the release that this one was built on."""
        return self.store.release(self.base_number)

    def row_count(self, name: str) -> int:
        """Return the row count recorded at write time, or 0 if the table was never written."""
        return sum(self.folders(name).values())

    def read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read the given directories of the table, which may belong to another release."""
        spark = self.store.spark
        schema = StructType.fromJson(self.tables[name].schema)
        if not folders:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(
            *(f"{self.store.root}/{folder}" for folder in folders)
        )


@dataclass(frozen=True)
class ReleaseStore:
    """A directory of releases that supports a single writer at a time."""

    spark: SparkSession
    root: str

    def latest(self) -> Release:
        """Return the most recently published release."""
        manifest_names = files.list_names(self.spark, f"{self.root}/published")
        return self.release(
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )

    def release(self, number: int) -> Release:
        """Return the release with the given number."""
        if number == 0:
            return Release(self)
        path = f"{self.root}/published/{_manifest_name(number)}"
        manifest = json.loads(files.read_text(self.spark, path))
        tables = {
            name: TableFolders(**entry) for name, entry in manifest["tables"].items()
        }
        return Release(self, number, manifest["base"], manifest["notes"], tables)

    def copies_of(self, name: str) -> list[str]:
        """List the table's directory in every load that wrote it, including superseded and unpublished loads."""
        folders = (
            f"{self.root}/data/{load}/{name}"
            for load in files.list_names(self.spark, f"{self.root}/data")
        )
        return [folder for folder in folders if files.list_names(self.spark, folder)]

    def superseded_folders(self, keep: int = 1) -> list[str]:
        """List the table directories that a retention job may delete.

        The last ``keep`` releases stay readable without them, and the latest load can still be rerun.
        """
        latest = self.latest()
        releases = [self.release(number) for number in range(1, latest.number + 1)]
        retained = [
            latest,
            latest.base(),
            *(release for release in releases if release.number > latest.number - keep),
        ]
        return sorted(
            f"{self.root}/{folder}"
            for folder in _get_referenced_folders(releases)
            - _get_referenced_folders(retained)
        )


class Draft:
    """A staged release that will follow ``latest``, invisible to readers until it is published.

    It starts from the tables of ``base``, which is ``latest`` unless a load is being rerun.
    As a context manager, it deletes its staged files if the block raises before publishing.
    """

    def __init__(self, latest: Release, base: Release | None = None) -> None:
        self.follows, self.base = latest, base or latest
        self._store = latest.store
        self._number = latest.number + 1
        self._tables = dict(self.base.tables)
        self._folder = files.UniqueFolder(
            self._store.spark, f"{self._store.root}/data", "load"
        )
        self._may_be_visible = False

    @classmethod
    def amending(cls, latest: Release) -> Draft:
        """Create a draft that supersedes ``latest`` with the same tables and base, so its load can still be rerun."""
        draft = cls(latest, latest.base())
        draft._tables = dict(latest.tables)
        return draft

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None and not self._may_be_visible:
            self._folder.discard()

    def write(self, name: str, df: DataFrame, settled: Column | None = None) -> None:
        """Replace the table's mutable rows. Rows matching ``settled`` become immutable and are kept permanently."""
        flagged_df = df.withColumn(
            "settled", F.lit(False) if settled is None else settled
        )
        live, newly_settled = self._write_by_flag(name, flagged_df, "settled")
        previously_settled = (
            self.base.tables[name].settled if name in self.base.tables else {}
        )
        self._tables[name] = TableFolders(
            df.schema.jsonValue(), live, previously_settled | newly_settled
        )

    def adopt(self, name: str, folders: Collection[str]) -> None:
        """Add directories from the previous release to a newly written table by reference, without copying data."""
        table = self._tables[name]
        row_counts = self.follows.folders(name)
        self._tables[name] = replace(
            table,
            settled={folder: row_counts[folder] for folder in folders} | table.settled,
        )

    def write_split(
        self,
        df: DataFrame,
        accepted_table: str,
        rejected_table: str,
        diagnostic_columns: Sequence[str] = (),
    ) -> tuple[int, int]:
        """Replace the accepted and rejected tables in one pass. Rows with a non-null ``reason`` are rejected.

        Only the rejected table keeps ``reason`` and the ``diagnostic_columns``. Returns the row count of each table.
        """
        flagged_df = df.withColumn("rejected", F.col("reason").isNotNull())
        accepted, rejected = self._write_by_flag(accepted_table, flagged_df, "rejected")
        self._tables[accepted_table] = TableFolders(
            df.drop("reason", *diagnostic_columns).schema.jsonValue(), accepted
        )
        self._tables[rejected_table] = TableFolders(df.schema.jsonValue(), rejected)
        return sum(accepted.values()), sum(rejected.values())

    def read(self, name: str) -> DataFrame:
        """Read a table as it will be published."""
        return Release(self._store, tables=self._tables).read(name)

    def attachment(self, name: str) -> str:
        """Return a path within the draft for a non-table artifact, such as a fitted model."""
        return f"{self._folder.path}/{name}"

    def publish(self, **notes: Any) -> Release:
        """Publish all tables atomically, storing ``notes`` as metadata in the same commit."""
        manifest = {
            "base": self.base.number,
            "notes": notes,
            "tables": {name: asdict(folders) for name, folders in self._tables.items()},
        }
        folder = f"{self._store.root}/published"
        name = _manifest_name(self._number)
        self._may_be_visible = True
        try:
            files.create_whole(self._store.spark, folder, name, json.dumps(manifest))
        except FileExistsError as error:
            self._may_be_visible = False
            raise ConcurrentLoadError(f"Another load has published {error}") from error
        return Release(
            self._store, self._number, self.base.number, notes, dict(self._tables)
        )

    def _write_by_flag(
        self, name: str, df: DataFrame, flag: str
    ) -> list[dict[str, int]]:
        """Write ``df`` partitioned by the boolean ``flag`` column.

        Returns ``{directory: row count}`` for the false partition, then the true one; ``{}`` if it has no rows.
        """
        path = f"{self._folder.path}/{name}"
        metrics = Observation()
        observed_df = df.observe(
            metrics,
            F.count_if(~F.col(flag)).alias("false"),
            F.count_if(flag).alias("true"),
        )
        observed_df.write.partitionBy(flag).parquet(path)

        relative_path = path.removeprefix(f"{self._store.root}/")
        partitions = files.list_names(self._store.spark, path)
        return [
            (
                {f"{relative_path}/{flag}={value}": metrics.get[value]}
                if f"{flag}={value}" in partitions
                else {}
            )
            for value in ("false", "true")
        ]


def _get_referenced_folders(releases: Sequence[Release]) -> set[str]:
    return {
        path
        for release in releases
        for table in release.tables.values()
        for path in table.live | table.settled
    }


def _manifest_name(number: int) -> str:
    return f"{number:08d}.json"
