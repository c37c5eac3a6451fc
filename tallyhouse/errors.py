"""Exceptions raised by the load jobs."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError


class LoadError(RuntimeError):
    """A load failed, leaving its target tables unchanged."""


class EmptyDayError(LoadError):
    """A day that must have rows has none, which usually means a missing extract."""


class OutOfOrderLoadError(LoadError):
    """The load date is earlier than a day already loaded into the history."""


class ExtractUnavailableError(LoadError):
    """A day cannot be reloaded because one of its original extracts is no longer available."""


class TruncatedExtractError(LoadError):
    """An extract is missing so many keys that truncation is more likely than source deletions."""


class ConcurrentLoadError(LoadError):
    """Another load published the same tables while this one was running."""


class MissingColumnError(LoadError):
    """A source table is missing a column from its declared schema."""

    def __init__(self, table: str, columns: list[str]) -> None:
        super().__init__(f"{table} lacks these columns: {', '.join(columns)}")


class InvalidDatesError(LoadError):
    """A strict load found KYC dates that cannot be parsed."""

    def __init__(self, bad_rows: int) -> None:
        super().__init__(f"{bad_rows} customer rows have an unreadable kyc_date")
        self.bad_rows = bad_rows


def format_root_cause(error: BaseException) -> str:
    """Return a one-line summary of the root cause, without the JVM stack trace."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.toString()
    else:
        message = str(error)
    return message.strip().partition("\n")[0] or type(error).__name__
