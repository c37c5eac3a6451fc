"""Incrementally refresh the monthly mart from the star schema, recomputing only the months that changed."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_month_key
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.operators.scd2 import VALID_FROM
from tallyhouse.plans import facts
from tallyhouse.plans.dimensions import ACCOUNT, BRANCH, CURRENCY
from tallyhouse.plans.monthly_mart import compute_monthly_totals, with_month_end_names
from tallyhouse.sinks.releases import Release
from tallyhouse.sinks.run_log import SUCCESS, LogEntry
from tallyhouse.sinks.scratch import Scratch
from tallyhouse.sinks.warehouse import Fact, Warehouse
from tallyhouse.sources.schemas import AMOUNT_TOTAL, BIGINT, INT, TEXT, build_schema

MART = Fact(
    "monthly_mart",
    build_schema(
        month_id=INT,
        branch_id=BIGINT,
        currency_id=BIGINT,
        branch_name=TEXT,
        currency_code=TEXT,
        payment_count=BIGINT,
        payment_amount=AMOUNT_TOTAL,
        commission=AMOUNT_TOTAL,
        account_count=BIGINT,
        balance=AMOUNT_TOTAL,
        loan_count=BIGINT,
        principal_past_due=AMOUNT_TOTAL,
        built_from=TEXT,
        date_id=INT,
    ),
)
"""Partitioned by the first day of each month. ``built_from`` holds a digest of the month's inputs."""

# The column that the mart looks up in each dimension.
_DIMENSION_LOOKUPS = (
    (ACCOUNT, "currency_id"),
    (BRANCH, "branch_name"),
    (CURRENCY, "currency_code"),
)


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Read the mart as of its last refresh."""
    return warehouse.fact(MART).read().drop("built_from", "date_id")


def refresh_mart(warehouse: Warehouse) -> list[int]:
    """Rebuild the months whose facts or dimension versions have changed, and return their IDs.

    This includes earlier months with late-arriving payments. Change detection reads no fact rows. Each
    month is overwritten together with its digest, so the next run completes an interrupted refresh.
    """
    mart = warehouse.fact(MART)
    release = warehouse.dimensions.latest()
    with warehouse.run_log.recording_failure(MART.name), Scratch(
        warehouse.spark, "mart"
    ) as scratch:
        digests = _compute_input_digests(warehouse, release)
        stored_digests = dict(
            mart.read().select("month_id", "built_from").distinct().collect()
        )
        stale_months = {
            month
            for month in digests.keys() | stored_digests.keys()
            if digests.get(month) != stored_digests.get(month)
        }

        row_count, rebuilt_months = 0, set()
        if stale_months:
            totals_df = scratch.keep(
                compute_monthly_totals(
                    *_read_monthly_facts(warehouse, stale_months),
                    release.read(ACCOUNT.name),
                )
            )
            enriched_df = with_month_end_names(
                totals_df, release.read(BRANCH.name), release.read(CURRENCY.name)
            )
            metadata = [
                (month, digests.get(month), month * 100 + 1) for month in stale_months
            ]
            metadata = create_local_df(
                warehouse.spark,
                metadata,
                "month_id int, built_from string, date_id int",
            )
            write_result = mart.replace_days(
                enriched_df.join(F.broadcast(metadata), "month_id")
            )
            row_count, rebuilt_months = write_result.rows, {
                date_id // 100 for date_id in write_result.date_ids
            }
        empty_months = (stale_months & stored_digests.keys()) - rebuilt_months
        for month in empty_months:
            mart.clear_day(month * 100 + 1)
        warehouse.run_log.record(
            LogEntry(
                MART.name,
                SUCCESS,
                row_count,
                f"Refreshed {len(rebuilt_months | empty_months)} months",
            )
        )
    return sorted(rebuilt_months | empty_months)


def _read_monthly_facts(
    warehouse: Warehouse, months: Collection[int]
) -> list[DataFrame]:
    """Return all payments in ``months``, followed by the balances and loans from each month's last snapshot."""
    tables = [
        warehouse.fact(fact)
        for fact in (facts.PAYMENTS, facts.ACCOUNT_BALANCES, facts.LOANS)
    ]
    date_ids_per_table = [
        [date_id for date_id in table.days() if date_id // 100 in months]
        for table in tables
    ]
    fact_dfs = [tables[0].read(date_ids_per_table[0])]
    for table, date_ids in zip(tables[1:], date_ids_per_table[1:], strict=True):
        last_date_id_by_month = {
            date_id // 100: date_id for date_id in sorted(table.row_counts(date_ids))
        }
        fact_dfs.append(table.read(last_date_id_by_month.values()))
    return fact_dfs


def _compute_input_digests(warehouse: Warehouse, release: Release) -> dict[int, str]:
    """Hash each month's fact file names and all dimension versions that start by month end.

    Every write produces new file names, so they are enough to detect changed facts.
    """
    files_by_month = defaultdict(list)
    for fact in (facts.PAYMENTS, facts.ACCOUNT_BALANCES, facts.LOANS):
        for path in warehouse.fact(fact).read().inputFiles():
            date_id, file_name = re.search(r"date_id=(\d+)/([^/]+)$", path).groups()
            files_by_month[int(date_id) // 100].append(
                f"{fact.name}/{date_id}/{file_name}"
            )

    versions_df = union_all(
        release.read(dimension.name).select(
            to_month_key(VALID_FROM).alias("month_id"),
            F.xxhash64(
                F.lit(dimension.name), *dimension.rule.key, VALID_FROM, column
            ).alias("hash"),
        )
        for dimension, column in _DIMENSION_LOOKUPS
    )
    checksums = sorted(
        map(tuple, versions_df.groupBy("month_id").agg(F.bit_xor("hash")).collect())
    )
    return {
        month: sha256(
            repr(
                (sorted(files), [entry for entry in checksums if entry[0] <= month])
            ).encode()
        ).hexdigest()
        for month, files in files_by_month.items()
    }
