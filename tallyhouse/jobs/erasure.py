"""Erase the PII of customers deleted from the source, preserving keys, dates and amounts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import TruncatedExtractError
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans import dimensions, facts
from tallyhouse.session import run_concurrently
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.run_log import SUCCESS, LogEntry
from tallyhouse.sinks.scratch import Scratch

PROCESS_NAME = "customer_erasure"

MAX_SHRINKAGE = 0.1
"""Maximum fractional drop in customer count from the largest extract before the latest is considered truncated."""


@dataclass(frozen=True)
class PiiTableSpec:
    """A table's PII columns, its customer ID SQL expression, and a column that distinguishes a customer's rows."""

    table: str
    columns: tuple[str, ...]
    customer: str
    row_id: str

    def values(self) -> Column:
        """Count the non-null PII values in each row."""
        return sum(F.col(column).isNotNull().cast("int") for column in self.columns)

    def marked(self, df: DataFrame, departed_ids: DataFrame) -> DataFrame:
        """Add ``_customer`` and a ``departed`` flag for customers in ``departed_ids``, which must be distinct."""
        departed_lookup = departed_ids.selectExpr(
            "customer_id AS _customer", "true AS departed"
        )
        keyed_df = df.withColumn("_customer", F.expr(self.customer))
        return lookup_join(
            keyed_df, departed_lookup, ["_customer"], row_id=self.row_id
        ).fillna(False, ["departed"])

    def due(self, df: DataFrame, departed_ids: DataFrame) -> DataFrame:
        """Return the rows of departed customers that still contain PII."""
        return self.marked(df.filter(self.values() > 0), departed_ids).filter(
            "departed"
        )

    def erased(self, df: DataFrame, departed_ids: DataFrame) -> DataFrame:
        """Return all rows, with PII columns set to null for departed customers."""
        redacted_columns = {
            column: F.when(~F.col("departed"), F.col(column)) for column in self.columns
        }
        return (
            self.marked(df, departed_ids)
            .withColumns(redacted_columns)
            .select(df.columns)
        )


CUSTOMER_PII = PiiTableSpec(
    dimensions.CUSTOMER.name,
    ("name", "surname", "cnp_cui"),
    "customer_id",
    "valid_from",
)
ADDRESS_PII = PiiTableSpec(
    dimensions.ADDRESS.name,
    ("street", "street_nr", "apt"),
    "if(source_type = 'CUST', source_id, NULL)",
    "source_id",
)
PAYEE_PII = PiiTableSpec(
    facts.PAYMENTS.name,
    ("counterprty_name", "counterprty_accnt"),
    "customer_id",
    "payment_id",
)


def find_departed_customers(customers: DataFrame) -> DataFrame:
    """Return each ``customer_id`` that appears in an earlier extract but not in the latest."""
    latest_extract_date = customers.agg(F.max("extract_date")).scalar()
    last_seen_df = customers.groupBy("customer_id").agg(
        F.max("extract_date").alias("last_seen")
    )
    return (
        last_seen_df.filter(F.col("last_seen") < latest_extract_date)
        .select("customer_id")
        .dropna()
    )


def summarize_pii_values(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` and number of non-null PII ``values`` per ``table_name`` and ``customer_id``."""
    release = warehouse.dimensions.latest()
    dfs_by_spec = {
        CUSTOMER_PII: release.read(CUSTOMER_PII.table),
        ADDRESS_PII: release.read(ADDRESS_PII.table).filter(
            F.expr(ADDRESS_PII.customer).isNotNull()
        ),
        PAYEE_PII: warehouse.fact(facts.PAYMENTS).read(),
    }
    return union_all(
        df.groupBy(
            F.lit(spec.table).alias("table_name"),
            F.expr(spec.customer).alias("customer_id"),
        ).agg(F.count("*").alias("row_count"), F.sum(spec.values()).alias("values"))
        for spec, df in dfs_by_spec.items()
    )


def erase_departed(
    warehouse: Warehouse, customers: DataFrame, max_shrinkage: float = MAX_SHRINKAGE
) -> dict[str, int]:
    """Run :func:`erase_customers` for customers missing from the latest extract of ``customers``.

    Erasure is irreversible, and a truncated or misdated extract looks like a mass deletion. If the latest
    extract is smaller than the largest by more than ``max_shrinkage``, FAILED is logged and nothing is erased.
    """
    with warehouse.run_log.recording_failure(PROCESS_NAME):
        counts_by_day = dict(
            customers.groupBy("extract_date")
            .agg(F.count_distinct("customer_id"))
            .collect()
        )
        if counts_by_day and counts_by_day[latest_day := max(counts_by_day)] < (
            1 - max_shrinkage
        ) * (max_count := max(counts_by_day.values())):
            raise TruncatedExtractError(
                f"Nothing erased: the extract of {latest_day} has {counts_by_day[latest_day]} of {max_count} customers"
            )
    return erase_customers(warehouse, find_departed_customers(customers))


def erase_customers(warehouse: Warehouse, departed_ids: DataFrame) -> dict[str, int]:
    """Erase the PII of each ``customer_id`` in ``departed_ids``. Log and return the updated row count per table.

    Only folders that still contain their PII are rewritten, including those of superseded releases. The job
    is therefore idempotent, and an interrupted erasure can be completed by rerunning it. It must not run
    concurrently with a load.
    """

    def erase_table_pii(spec: PiiTableSpec) -> int:
        row_count = (
            _erase_payments(warehouse, departed_ids)
            if spec is PAYEE_PII
            else _erase_history(warehouse, spec, departed_ids)
        )
        warehouse.run_log.record(
            LogEntry(PROCESS_NAME, SUCCESS, row_count, f"Erased in {spec.table}")
        )
        return row_count

    specs = (CUSTOMER_PII, ADDRESS_PII, PAYEE_PII)
    with (
        warehouse.run_log.recording_failure(PROCESS_NAME),
        Scratch(warehouse.spark, "departed") as scratch,
    ):
        departed_ids = scratch.keep(departed_ids.select("customer_id").distinct())
        row_counts = run_concurrently(
            warehouse.spark, (partial(erase_table_pii, spec) for spec in specs)
        )
    return {
        spec.table: row_count for spec, row_count in zip(specs, row_counts, strict=True)
    }


def _erase_history(
    warehouse: Warehouse, spec: PiiTableSpec, departed_ids: DataFrame
) -> int:
    published_df = warehouse.dimensions.latest().read(spec.table)
    affected_count = spec.due(published_df, departed_ids).count()
    for folder in warehouse.dimensions.copies_of(spec.table):
        df = warehouse.spark.read.schema(published_df.schema).parquet(folder)
        if partitions := [
            value
            for (value,) in spec.due(df, departed_ids)
            .select("settled")
            .distinct()
            .collect()
        ]:
            writer = spec.erased(
                df.filter(F.col("settled").isin(partitions)), departed_ids
            ).write.partitionBy("settled")
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(folder)
    return affected_count


def _erase_payments(warehouse: Warehouse, departed_ids: DataFrame) -> int:
    table = warehouse.fact(facts.PAYMENTS)
    affected_counts_by_day = dict(
        PAYEE_PII.due(table.read(), departed_ids).groupBy("date_id").count().collect()
    )
    if affected_counts_by_day:
        table.replace_days(
            PAYEE_PII.erased(table.read(affected_counts_by_day), departed_ids)
        )
    return sum(affected_counts_by_day.values())
