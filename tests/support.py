"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import SOURCE_SCHEMAS


def write_rows(path: Path, table_name: str, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(SOURCE_SCHEMAS[table_name])), path
    )


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    assert tables.keys() <= SOURCE_SCHEMAS.keys()
    for name in SOURCE_SCHEMAS:
        write_rows(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def sort_rows(records: Iterable[Iterable]) -> list[tuple]:
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under the directory, to detect what a job changed."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def run_sql(statement: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, sort_rows(result.fetchall())


def run_queries_concurrently(
    queries: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Future]:
    """Return a future of each query's columns and rows. Small queries mostly wait, so concurrency saves minutes."""

    def collect_result(query: Callable[[], DataFrame]) -> tuple[list[str], list[tuple]]:
        result_df = query()
        return result_df.columns, rows(result_df)

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(collect_result, query) for name, query in queries.items()
        }


def get_selected_names(request: pytest.FixtureRequest) -> set[str]:
    """Return the ``name`` parameter values of the requesting module's tests selected for this run."""
    cases = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return {
        case.callspec.params["name"] for case in cases if "name" in case.callspec.params
    }


def assert_equals_sql(
    actual: tuple[list[str], list[tuple]], statement: str, source_dir: str
) -> None:
    columns, expected = run_sql(statement, source_dir)
    approx_expected = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]
    assert actual == (columns, approx_expected)
