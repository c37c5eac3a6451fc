"""Read the operational source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingColumnError
from tallyhouse.operators.extracts import extract_days
from tallyhouse.operators.frames import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import SOURCE_SCHEMAS

EXTRACTED_TABLES = frozenset(
    name for name, schema in SOURCE_SCHEMAS.items() if "extract_date" in schema.names
)
"""Tables extracted as a full snapshot on each load date."""


@dataclass(frozen=True)
class Sources:
    """Reader for source tables stored as Parquet files or directories at ``<root>/<name>.parquet``.

    ``sources["loans"]`` reads a table with its declared schema. Large tables may be partitioned
    by ``extract_date`` or ``transaction_date`` so that the jobs' date filters can prune partitions.
    """

    spark: SparkSession
    root: str
    supplied: Mapping[str, DataFrame] = field(default_factory=dict)
    days: Sequence[date] | None = None
    state_of: date | None = None

    def __getitem__(self, name: str) -> DataFrame:
        schema = self._delivered_schema(name)
        if name in self.supplied:
            df = self.supplied[name].select(*schema.names).to(schema)
        else:
            parquet_df = self.spark.read.schema(schema).parquet(self._path(name))
            df = parquet_df.selectExpr(*schema.names)
        if self.state_of is not None and name in EXTRACTED_TABLES:
            df = df.withColumn("extract_date", F.lit(self.state_of))
        if self.days is not None and name in EXTRACTED_TABLES:
            df = df.filter(F.col("extract_date").isin(list(self.days)))
        return df

    def read(self, *names: str) -> list[DataFrame]:
        """Read the named tables in the given order."""
        return [self[name] for name in names]

    def using(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, e.g. by DataFrames from a catalog or JDBC."""
        return replace(self, supplied={**self.supplied, **tables})

    def on_days(self, days: Sequence[date]) -> Sources:
        """Return a copy that filters every snapshot table to the extract dates in ``days``."""
        return replace(self, days=tuple(days))

    def on_all_days(self) -> Sources:
        """Return a copy without the date filter set by :meth:`on_days`."""
        return replace(self, days=None)

    def as_state_of(self, day: date) -> Sources:
        """Return a copy that reads operational tables, which have no ``extract_date``, as snapshots dated ``day``."""
        return replace(self, state_of=day)

    def deliveries(
        self, names: Iterable[str], first: date = date.min, last: date = date.max
    ) -> set[tuple[str, date]]:
        """Return the (table, extract date) pairs from ``first`` to ``last`` inclusive. Reads only the date column."""
        snapshot_tables = sorted(EXTRACTED_TABLES.intersection(names))
        if not snapshot_tables:
            return set()
        dates_df = union_all(
            self[name].select(F.lit(name).alias("table"), "extract_date")
            for name in snapshot_tables
        )
        in_range_df = dates_df.filter(
            f"extract_date BETWEEN DATE '{first}' AND DATE '{last}'"
        )
        return set(map(tuple, in_range_df.distinct().collect()))

    def extract_days(self, names: Iterable[str]) -> list[date]:
        """Return the distinct extract dates across the named tables, in ascending order."""
        return extract_days(*(self[name] for name in sorted(set(names))))

    def require_columns(self, names: Iterable[str]) -> None:
        """Raise :class:`MissingColumnError` if any of the named tables is missing a declared column.

        Spark reads a missing Parquet column as nulls, which a load would treat as a change to every row.
        """
        parquet_tables = sorted(set(names).difference(self.supplied))
        dfs = run_concurrently(
            self.spark,
            (
                partial(self.spark.read.parquet, self._path(name))
                for name in parquet_tables
            ),
        )
        for name, df in zip(parquet_tables, dfs, strict=True):
            actual_columns = {column.lower() for column in df.columns}
            if missing := [
                column
                for column in self._delivered_schema(name).names
                if column not in actual_columns
            ]:
                raise MissingColumnError(name, missing)

    def _delivered_schema(self, name: str) -> StructType:
        has_extract_date = self.state_of is None
        return StructType(
            [
                column
                for column in SOURCE_SCHEMAS[name]
                if has_extract_date or column.name != "extract_date"
            ]
        )

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"
