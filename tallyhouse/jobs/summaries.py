"""Control totals over warehouse tables, for checking the results of a load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, to_date_id
from tallyhouse.functions.money import total
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.operators.scd2 import VALID_FROM, VALID_UNTIL, is_open
from tallyhouse.plans import facts
from tallyhouse.plans.dimensions import DATE, HISTORY_DIMENSIONS, Dimension
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.releases import Release

_CONTROL_COLUMNS = ("date_id", "is_open", "country_id", "currency_id", "amount")

# (fact table, grouping column, primary measure column)
_FACT_MEASURES = (
    (facts.ACCOUNT_BALANCES, "currency_id", "current_balance"),
    (facts.LOANS, "currency_id", "initial_loan_amount"),
    (facts.PAYMENTS, "country_id", "amount"),
)


class ControlTotal(NamedTuple):
    """Row count, open version count and sum of the primary measure for one table."""

    rows: int = 0
    open_rows: int = 0
    amount: Decimal = Decimal(0)


def compute_dimension_sizes(release: Release) -> DataFrame:
    """Return row, business key and open version counts and the latest ``valid_from`` for each SCD2 dimension.

    The date dimension is included with row and key counts only.
    """
    key_stats_df = (
        _union_dimension_versions(release, HISTORY_DIMENSIONS)
        .groupBy("dimension", "business_key")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_open()).alias("open"),
            F.max(VALID_FROM).alias("newest"),
        )
    )
    sizes_df = key_stats_df.groupBy("dimension").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("key_count"),
        F.sum("open").alias("open_count"),
        F.max("newest").alias("last_valid_from"),
    )
    names_df = create_local_df(
        release.store.spark,
        [(dim.name,) for dim in HISTORY_DIMENSIONS],
        "dimension string",
    )
    calendar_df = release.read(DATE.name).selectExpr(
        f"'{DATE.name}' AS dimension", "count(*) AS row_count", "count(*) AS key_count"
    )
    return (
        names_df.join(sizes_df, "dimension", "left")
        .fillna(0)
        .unionByName(calendar_df, allowMissingColumns=True)
    )


def count_versions_per_load(
    release: Release, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Count the versions added to each dimension per load date, and how many of them are still open."""
    return (
        _union_dimension_versions(release, dimensions)
        .groupBy("dimension", VALID_FROM)
        .agg(
            F.count("*").alias("version_count"),
            F.count_if(is_open()).alias("open_count"),
        )
    )


def compute_daily_payment_totals(payments_df: DataFrame) -> DataFrame:
    """Return the daily row count, total amount and total commission of the payment fact table."""
    return payments_df.groupBy("date_id").agg(
        F.count("*").alias("row_count"),
        total("amount").alias("amount"),
        total("commission").alias("commission"),
    )


def summarize_merge(
    before_df: DataFrame, merge_metrics_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return daily payment fact row counts before and after a merge, joined with the metrics it reported."""
    before_counts_df = before_df.groupBy("date_id").agg(
        F.count("*").alias("rows_before")
    )
    after_counts_df = after_df.groupBy("date_id").agg(F.count("*").alias("rows_after"))
    return (
        after_counts_df.join(before_counts_df, "date_id", "left")
        .join(merge_metrics_df, "date_id", "left")
        .fillna(0, ["rows_before", "rows_added", "amount_added"])
        .select(
            "date_id",
            "rows_before",
            "rows_added",
            "rows_after",
            "amount_added",
            "max_days_late",
        )
    )


def summarize_erasure(
    before_df: DataFrame, departed_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return the ``departed`` flag and PII value counts before and after erasure, per table and customer.

    Null customer IDs are included.
    """
    join_key = F.struct("table_name", "customer_id").alias("key")
    return (
        after_df.select(join_key, "row_count", F.col("values").alias("values_after"))
        .join(
            before_df.select(join_key, F.col("values").alias("values_before")),
            "key",
            "full",
        )
        .join(
            departed_df.withColumn("departed", F.lit(True)),
            F.col("key.customer_id") == F.col("customer_id"),
            "left",
        )
        .fillna(False, ["departed"])
        .select("key.*", "departed", "row_count", "values_before", "values_after")
    )


def union_warehouse_tables(warehouse: Warehouse) -> DataFrame:
    """Union all SCD2 dimensions and fact tables, projected to the columns needed for control totals.

    The columns are ``table_name``, ``date_id`` (the start date for dimension versions), ``is_open``,
    ``country_id`` (payments only), ``currency_id`` (snapshot facts only) and ``amount`` (the primary measure).
    """
    release = warehouse.dimensions.latest()
    tables = {
        dim.name: release.read(dim.name).select(
            date_key(VALID_FROM).alias("date_id"), is_open().alias("is_open")
        )
        for dim in HISTORY_DIMENSIONS
        if dim.name in release.tables
    }
    for fact, group_col, amount_col in _FACT_MEASURES:
        tables[fact.name] = (
            warehouse.fact(fact)
            .read()
            .select("date_id", group_col, F.col(amount_col).alias("amount"))
        )

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        columns = (
            column if column in df.columns else f"NULL AS {column}"
            for column in _CONTROL_COLUMNS
        )
        return df.selectExpr(f"'{name}' AS table_name", *columns)

    union_df = union_all(align_schema(name, df) for name, df in tables.items())
    return union_df.withColumn("is_open", F.col("is_open").eqNullSafe(True))


def compute_daily_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total amount of each SCD2 dimension and fact table by date, country and currency."""
    grouped = union_warehouse_tables(warehouse).groupBy(
        "table_name", "date_id", "country_id", "currency_id"
    )
    return grouped.agg(F.count("*").alias("row_count"), total("amount").alias("amount"))


def compute_control_totals(
    warehouse: Warehouse, day: date | None = None
) -> dict[str, ControlTotal]:
    """Return the current control totals of each SCD2 dimension and fact table, including empty tables.

    If ``day`` is given, only rows with that date are counted.
    """
    df = union_warehouse_tables(warehouse)
    filtered_df = df if day is None else df.filter(F.col("date_id") == to_date_id(day))
    total_rows = (
        filtered_df.groupBy("table_name")
        .agg(F.count("*"), F.count_if("is_open"), total("amount"))
        .collect()
    )
    table_names = [
        *(dim.name for dim in HISTORY_DIMENSIONS),
        *(fact.name for fact, _, _ in _FACT_MEASURES),
    ]
    return dict.fromkeys(table_names, ControlTotal()) | {
        name: ControlTotal(*totals) for name, *totals in total_rows
    }


def _union_dimension_versions(
    release: Release, dimensions: Sequence[Dimension]
) -> DataFrame:
    return union_all(
        release.read(dim.name).selectExpr(
            f"'{dim.name}' AS dimension",
            f"CAST(struct({', '.join(dim.rule.key)}) AS string) AS business_key",
            VALID_FROM,
            VALID_UNTIL,
        )
        for dim in dimensions
    )
