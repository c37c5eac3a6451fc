"""Streaming feeds for extracts. A batch may contain a partial extract or several; writes scale with batch size."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.operators.extracts import get_latest_records, deduplicate_extracts
from tallyhouse.operators.scd2 import VALID_FROM, VALID_UNTIL, is_open
from tallyhouse.operators.scd2_variants import ReplayTolerantScd2
from tallyhouse.operators.skew import lookup_join, prefilter_by_keys
from tallyhouse.plans import facts
from tallyhouse.plans.alternative_dimensions import stage_customer_addresses
from tallyhouse.plans.facts import ACCOUNT_SNAPSHOT_KEY, LOAN_ACCOUNT_COLUMNS
from tallyhouse.sinks.folded_table import IncrementalAggregateTable
from tallyhouse.sinks.scratch import Scratch
from tallyhouse.sinks.warehouse import Fact, Warehouse
from tallyhouse.sources.schemas import INT, SOURCE_SCHEMAS, build_schema
from tallyhouse.streaming.feed import batch_name


class LatestAccountsFeed:
    """Maintains the latest record per account by ``extract_date``, regardless of arrival order."""

    name = "latest_accounts"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._table = IncrementalAggregateTable(
            warehouse.store(self.name), lambda df: get_latest_records(df, "account_id")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(batch_df, batch_name(batch_df, batch_id))

    def read(self) -> DataFrame:
        return self._table.read()


class AddressHistoryFeed:
    """Maintains SCD2 address history from customer extracts that arrive in chronological order.

    Each batch is merged with its customers' open versions. Only new and newly closed versions are written.
    """

    name = "streamed_customer_address"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._table = IncrementalAggregateTable(
            warehouse.store(self.name), _deduplicate_versions
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scd2 = ReplayTolerantScd2(("customer_id",))
        staged_df = stage_customer_addresses(batch_df)
        stored_df = self._table.parts()
        with Scratch(self.warehouse.spark, "batch") as scratch:
            if stored_df is None:
                changed_df = scd2.merge(None, staged_df)
            else:
                affected_df = stored_df.join(
                    batch_df.select("customer_id").distinct(),
                    "customer_id",
                    "left_semi",
                )
                open_df = scratch.keep(
                    _deduplicate_versions(affected_df).filter(is_open())
                )
                changed_df = scd2.merge(open_df, staged_df).join(
                    open_df, ["customer_id", VALID_FROM, VALID_UNTIL], "left_anti"
                )
            self._table.add(
                changed_df.select(*staged_df.columns, VALID_UNTIL),
                batch_name(batch_df, batch_id),
            )

    def read(self) -> DataFrame:
        return self._table.read()


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep each version's latest state. It is written when opened and again when closed, so keep the earliest end."""
    window = Window.partitionBy("customer_id").orderBy(VALID_FROM, VALID_UNTIL)
    is_outdated = F.lag(VALID_FROM).over(window).eqNullSafe(F.col(VALID_FROM))
    return (
        versions.withColumn("_is_outdated", is_outdated)
        .filter("NOT _is_outdated")
        .drop("_is_outdated")
    )


def _by_day(name: str, source_table: str, columns: tuple[str, ...] | list[str]) -> Fact:
    return Fact(
        name,
        build_schema(
            date_id=INT,
            **{
                column: SOURCE_SCHEMAS[source_table][column].dataType
                for column in columns
            },
        ),
    )


@dataclass(frozen=True)
class LoanFactFeed:
    """Maintains the loan fact table from :func:`union_loan_and_account_streams`. Either side may arrive first.

    New loans are joined to the accounts received so far, and new accounts are joined to pending loans.
    Only matches missing from the fact table are appended. Unlike a stream-stream join, this keeps no extracts
    in the state store, splits skewed account keys, and never drops late rows.
    """

    warehouse: Warehouse

    name: ClassVar[str] = "fact_loans_stream"
    arrived: ClassVar[Fact] = _by_day(
        "arrived_accounts", "bank_accounts", LOAN_ACCOUNT_COLUMNS
    )
    waiting: ClassVar[Fact] = _by_day(
        "waiting_loans", "loans", SOURCE_SCHEMAS["loans"].names
    )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        fact_table, accounts_table, pending_table = (
            self.warehouse.fact(fact)
            for fact in (facts.LOANS, self.arrived, self.waiting)
        )
        date_ids = [
            date_id for (date_id,) in batch_df.select("date_id").distinct().collect()
        ]
        new_loans_df = deduplicate_extracts(
            batch_df.filter("loan IS NOT NULL").select("date_id", "loan.*"), "loan_id"
        )
        new_accounts_df = batch_df.filter("account IS NOT NULL").select(
            "date_id", "account.*"
        )

        with Scratch(self.warehouse.spark, "batch") as scratch:
            new_loans_df = scratch.keep(new_loans_df.filter("account_id IS NOT NULL"))
            new_accounts_df = scratch.keep(
                new_accounts_df.select(*self.arrived.schema.names).distinct()
            )
            existing_accounts_df = prefilter_by_keys(
                accounts_table.read(date_ids),
                new_loans_df.select(*ACCOUNT_SNAPSHOT_KEY),
            )
            accounts_df = new_accounts_df.unionByName(existing_accounts_df)

            loans_df = new_loans_df.unionByName(
                _join_loans_on_account_key(
                    pending_table.read(date_ids), new_accounts_df, "left_semi"
                )
            )
            matched_df = scratch.keep(facts.build_loan_facts(loans_df, accounts_df))
            join_keys = ["loan_id", "date_id"]
            fact_table.append(
                matched_df.join(
                    prefilter_by_keys(
                        fact_table.read(date_ids).select(join_keys),
                        matched_df.select(join_keys),
                    ),
                    join_keys,
                    "left_anti",
                )
            )
            pending_table.append(
                _join_loans_on_account_key(new_loans_df, accounts_df, "left_anti")
            )
            accounts_table.append(new_accounts_df)

    def read(self) -> DataFrame:
        return self.warehouse.fact(facts.LOANS).read()


def _join_loans_on_account_key(
    loans_df: DataFrame, accounts_df: DataFrame, how: str
) -> DataFrame:
    return lookup_join(
        loans_df,
        accounts_df.select(*ACCOUNT_SNAPSHOT_KEY),
        ACCOUNT_SNAPSHOT_KEY,
        row_id="loan_id",
        how=how,
    )


def union_loan_and_account_streams(
    loans_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Union the two streams for :class:`LoanFactFeed`. Each source keeps its own read rate and offsets."""
    date_id = date_key("extract_date").alias("date_id")
    return loans_df.select(date_id, F.struct("*").alias("loan")).unionByName(
        accounts_df.select(date_id, F.struct("*").alias("account")),
        allowMissingColumns=True,
    )
