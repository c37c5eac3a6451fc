"""Streaming feeds for payments that tolerate out-of-order records and arbitrarily late duplicates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import risk_category_id
from tallyhouse.functions.dates import date_key
from tallyhouse.functions.money import total
from tallyhouse.operators.as_of import join_as_of, build_versions
from tallyhouse.operators.skew import prefilter_by_keys
from tallyhouse.plans import facts
from tallyhouse.sinks import files
from tallyhouse.sinks.day_table import DayPartitionedTable
from tallyhouse.sinks.folded_table import IncrementalAggregateTable
from tallyhouse.sinks.run_log import SUCCESS, LogEntry
from tallyhouse.sinks.scratch import Scratch
from tallyhouse.sinks.warehouse import Fact, Warehouse
from tallyhouse.sources import Sources
from tallyhouse.sources.schemas import BIGINT, INT, build_schema
from tallyhouse.streaming.feed import batch_name


def _filter_new_rows(
    deduplicated_df: DataFrame, batch_df: DataFrame, table: DayPartitionedTable
) -> DataFrame:
    """Return rows not yet in ``table``. Duplicates share a date, so only the batch's date partitions are read."""
    dates_df = (
        batch_df.filter(facts.is_booked())
        .select(date_key("transaction_date"))
        .distinct()
    )
    existing_ids_df = table.read(date_id for (date_id,) in dates_df.collect()).select(
        "payment_id"
    )
    return deduplicated_df.join(
        prefilter_by_keys(existing_ids_df, batch_df.select("payment_id")),
        "payment_id",
        "left_anti",
    )


@dataclass(frozen=True)
class PaymentFactFeed:
    """Appends each completed payment to the fact table exactly once, and logs each batch's insert count once."""

    warehouse: Warehouse
    sources: Sources

    name: ClassVar[str] = "fact_payments_stream"

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        table = self.warehouse.fact(facts.PAYMENTS)
        counts_dir = f"{self.warehouse.root}/{self.name}_batches"
        batch_key = batch_name(batch_df, batch_id)
        with Scratch(spark, "batch") as scratch:
            facts_df = facts.build_payment_facts(
                batch_df, self.sources["partner_banks"]
            )
            new_df, row_count = scratch.keep_counted(
                _filter_new_rows(facts_df, batch_df, table)
            )
            # Save the row count before appending, since a replay would filter out rows already written.
            if not files.exists(spark, f"{counts_dir}/{batch_key}"):
                files.create_whole(spark, counts_dir, batch_key, str(row_count))
            table.append(new_df)
        entry = LogEntry(
            self.name,
            SUCCESS,
            int(files.read_text(spark, f"{counts_dir}/{batch_key}")),
            f"Stored batch {batch_id}",
        )
        self.warehouse.run_log.record(entry, once_as=f"{self.name}-{batch_key}")

    def read(self) -> DataFrame:
        return self.warehouse.fact(facts.PAYMENTS).read()


class DailyTotalsFeed(ABC):
    """Maintains daily totals, using a ledger of processed payment ids for deduplication.

    Each batch aggregates only new payments, writes the totals under its batch name, then appends the ids to the
    ledger. After a failure between the two writes, a replay keeps the stored totals and completes the ledger write.
    """

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._ledger = warehouse.fact(
            Fact(f"{self.name}_ledger", build_schema(payment_id=BIGINT, date_id=INT))
        )
        self._totals = IncrementalAggregateTable(
            warehouse.store(self.name), self.add_up
        )

    @abstractmethod
    def entries(self, booked_df: DataFrame) -> DataFrame:
        """Map each payment to a partial aggregate row. The input is deduplicated and has a ``date_id`` column."""

    @abstractmethod
    def add_up(self, totals_df: DataFrame) -> DataFrame:
        """Merge partial aggregates."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        booked_df = facts.get_booked_payments(
            batch_df.drop("counterparty_name", "counterparty_account")
        )
        payments_df = booked_df.withColumn(
            "date_id", date_key("transaction_date")
        ).drop("status")
        with Scratch(self.warehouse.spark, "batch") as scratch:
            new_df = scratch.keep(_filter_new_rows(payments_df, batch_df, self._ledger))
            self._totals.add(self.entries(new_df), batch_name(batch_df, batch_id))
            self._ledger.append(new_df)

    def read(self) -> DataFrame:
        return self._totals.read()


class ChannelTotalsFeed(DailyTotalsFeed):
    """Maintains daily totals per channel. Payments posted after their day has closed are counted separately as late."""

    name = "daily_channel_totals"

    def __init__(self, warehouse: Warehouse, days_until_closed: int = 3) -> None:
        super().__init__(warehouse)
        self._days_until_closed = days_until_closed

    def entries(self, booked_df: DataFrame) -> DataFrame:
        is_late = facts.posting_lag_days() > self._days_until_closed
        return booked_df.withColumns(
            {
                "payment_count": (~is_late).cast("int"),
                "amount": F.when(~is_late, F.col("amount")),
                "commission": F.when(~is_late, F.col("commission")),
                "late_count": is_late.cast("int"),
                "late_amount": F.when(is_late, F.col("amount")),
            }
        )

    def add_up(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("date_id", "channel_id").agg(
            F.sum("payment_count").alias("payment_count"),
            total("amount").alias("amount"),
            total("commission").alias("commission"),
            F.sum("late_count").alias("late_count"),
            total("late_amount").alias("late_amount"),
        )


class RiskTotalsFeed(DailyTotalsFeed):
    """Maintains daily totals by the payer's risk category as of the transaction date.

    The risk history is computed once, from ``customers_df`` as of feed creation, and cached.
    """

    name = "daily_risk_totals"

    def __init__(self, warehouse: Warehouse, customers_df: DataFrame) -> None:
        super().__init__(warehouse)
        risk_col = risk_category_id(F.col("risk_category")).alias("risk_category_id")
        self._risks = build_versions(customers_df, "customer_id", risk_col).persist()

    def entries(self, booked_df: DataFrame) -> DataFrame:
        with_risk_df = join_as_of(
            booked_df,
            self._risks,
            "customer_id",
            "transaction_date",
            row_id="payment_id",
        )
        return with_risk_df.withColumns(
            {"payment_count": F.lit(1), "largest_amount": F.col("amount")}
        )

    def add_up(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("date_id", "risk_category_id").agg(
            F.sum("payment_count").alias("payment_count"),
            total("amount").alias("amount"),
            F.max("largest_amount").alias("largest_amount"),
        )
