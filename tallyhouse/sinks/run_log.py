"""The append-only log of job runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import format_root_cause
from tallyhouse.operators.frames import create_empty_df, create_local_df
from tallyhouse.sinks import files
from tallyhouse.sources.schemas import SOURCE_SCHEMAS

LOG_SCHEMA = SOURCE_SCHEMAS["etl_log"]

START = "START"
END = "END"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


@dataclass(frozen=True)
class LogEntry:
    """A run log entry. If ``day_only`` is set, its ``execution_date`` is truncated to midnight."""

    process_name: str
    status: str
    records_processed: int = 0
    details: str | None = None
    error_message: str | None = None
    day_only: bool = False


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class RunLog:
    """A Parquet log table. Each append writes to its own directory, so concurrent jobs never conflict."""

    spark: SparkSession
    path: str
    clock: Callable[[], datetime] = _utc_now

    def read(self) -> DataFrame:
        """Read all log entries."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def record(self, *entries: LogEntry, once_as: str | None = None) -> None:
        """Append the entries with the current timestamp. ``once_as`` is an optional idempotency key."""
        if not entries:
            return
        now = self.clock()
        midnight = now.replace(hour=0, minute=0, second=0, microsecond=0)
        rows = [
            (
                entry.process_name,
                midnight if entry.day_only else now,
                entry.records_processed,
                entry.status,
                entry.error_message,
                entry.details,
                now,
            )
            for entry in entries
        ]
        self.append(create_local_df(self.spark, rows, LOG_SCHEMA).coalesce(1), once_as)

    @contextmanager
    def recording_failure(self, process_name: str) -> Iterator[None]:
        """Log FAILED with the error message if the block raises. The error is re-raised even if logging fails."""
        try:
            yield
        except Exception as error:
            try:
                self.record(
                    LogEntry(
                        process_name, FAILED, error_message=format_root_cause(error)
                    )
                )
            except Exception as log_error:
                error.add_note(
                    f"The failure could not be logged: {format_root_cause(log_error)}"
                )
            raise

    def append(self, df: DataFrame, once_as: str | None = None) -> None:
        """Atomically append complete log rows, such as those migrated from another log."""
        target_path = (
            f"{self.path}/{once_as or f'{self.clock():%Y%m%dT%H%M%S}-{uuid4().hex}'}"
        )
        if not files.exists(self.spark, target_path):
            staging_folder = files.UniqueFolder(self.spark, self.path, "_unfinished")
            df.to(LOG_SCHEMA).write.parquet(staging_folder.path)
            files.rename(self.spark, staging_folder.path, target_path)
