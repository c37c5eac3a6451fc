"""Streaming feeds write each row exactly once despite duplicates, replays, late data and failures."""

from __future__ import annotations

from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.functions.dates import OPEN_END_DATE as OPEN
from tallyhouse.sinks import Warehouse
from tallyhouse.sinks.day_table import DayPartitionedTable
from tallyhouse.sinks.folded_table import IncrementalAggregateTable
from tallyhouse.sinks.run_log import RunLog
from tallyhouse.sources import Sources
from tallyhouse.streaming.extracts import (
    AddressHistoryFeed,
    LatestAccountsFeed,
    LoanFactFeed,
    union_loan_and_account_streams,
)
from tallyhouse.streaming.feed import read_source_stream, drain
from tallyhouse.streaming.payments import (
    ChannelTotalsFeed,
    PaymentFactFeed,
    RiskTotalsFeed,
)
from tests.support import get_file_mtimes, rows, write_rows

MON, TUE, WED = (date(2025, 1, day) for day in (6, 7, 8))


def make_payment(payment_id, day=MON, **overrides):
    defaults = {
        "status": "COMPLETED",
        "posted_at": datetime(2025, 1, 8),
        "amount": 10,
        "customer_id": 1,
    }
    return defaults | {"payment_id": payment_id, "transaction_date": day} | overrides


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a file to a table's input directory and returns a stream over that directory."""
    file_counter = count()

    def add_file(table, *records):
        write_rows(
            tmp_path / table / f"{next(file_counter)}.parquet", table, list(records)
        )
        return read_source_stream(
            spark, str(tmp_path / table), table, files_per_batch=1
        )

    return add_file


def crash(*arguments):
    raise OSError("power cut")


def drain_with_crash_before_checkpoint(feed, stream):
    """Fail after writing the next micro-batch but before checkpointing it, then restart to replay it."""

    class FailingFeed:
        name, warehouse = feed.name, feed.warehouse

        def store(self, batch_df, batch_id):
            feed.store(batch_df, batch_id)
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        drain(FailingFeed(), stream)
    drain(feed, stream)


def test_payment_fact_writes_valid_payments_exactly_once(
    make_sources, warehouse, deliver
):
    banks = [
        {"bank_id": 7, "country_id": country_id, "extract_date": day}
        for country_id, day in enumerate((MON, TUE))
    ]
    feed = PaymentFactFeed(warehouse, make_sources(partner_banks=banks))
    deliver(
        "payments",
        make_payment(1, counterparty_bank_id=7),
        make_payment(2),
        make_payment(2),
        make_payment(3, None),
    )
    drain(feed, deliver("payments", make_payment(4, status="FAILED")))
    drain_with_crash_before_checkpoint(
        feed, deliver("payments", make_payment(2), make_payment(5, TUE))
    )

    assert rows(feed.read(), "payment_id", "date_id", "country_id") == [
        (1, 20250106, 1),
        (2, 20250106, None),
        (5, 20250107, None),
    ]
    log_rows = rows(warehouse.run_log.read(), "details", "records_processed")
    assert log_rows == [
        ("Stored batch 0", 2),
        ("Stored batch 1", 0),
        ("Stored batch 2", 1),
    ]


def test_batch_replayed_after_log_failure_logs_correct_row_count(
    make_sources, warehouse, deliver, monkeypatch
):
    feed = PaymentFactFeed(warehouse, make_sources())
    stream = deliver("payments", make_payment(1), make_payment(2))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(RunLog, "append", crash)
        drain(feed, stream)
    drain(feed, stream)
    assert (
        rows(warehouse.run_log.read(), "records_processed")
        == [(feed.read().count(),)]
        == [(2,)]
    )


def test_small_batch_is_deduplicated_against_large_partition(
    spark, make_sources, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    large_sources, small_sources = (
        Sources(
            session,
            make_sources(
                payments=[make_payment(payment_id) for payment_id in payment_ids]
            ).root,
        )
        for payment_ids in (range(5000), [17, 5000])
    )
    feed = PaymentFactFeed(
        Warehouse(session, str(tmp_path / "warehouse")), large_sources
    )
    for batch_id, sources in enumerate((large_sources, small_sources)):
        feed.store(sources["payments"], batch_id)
    assert rows(feed.read(), "payment_id") == [
        (payment_id,) for payment_id in range(5001)
    ]


def test_channel_totals_count_late_payments_separately(warehouse, deliver):
    feed = ChannelTotalsFeed(warehouse)
    on_time_payment = make_payment(
        1, posted_at=datetime(2025, 1, 9, 23, 59), commission=1
    )
    drain(
        feed,
        deliver(
            "payments", on_time_payment, make_payment(2, TUE, channel_id=4, amount=None)
        ),
    )
    drain_with_crash_before_checkpoint(
        feed,
        deliver(
            "payments",
            on_time_payment,
            make_payment(3, posted_at=datetime(2025, 1, 10), amount=7),
        ),
    )
    assert rows(feed.read()) == [
        (20250106, None, 1, 10, 1, 1, 7),
        (20250107, 4, 1, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "write",
    [(IncrementalAggregateTable, "add"), (DayPartitionedTable, "append")],
    ids=["totals", "ledger"],
)
def test_totals_recover_after_either_write_fails(
    warehouse, deliver, monkeypatch, write
):
    feed = ChannelTotalsFeed(warehouse)
    stream = deliver("payments", make_payment(1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(*write, crash)
        drain(feed, stream)
    drain(feed, deliver("payments", make_payment(1)))
    assert rows(feed.read(), "payment_count") == [(1,)]


def test_risk_totals_use_risk_category_as_of_transaction_date(
    make_sources, warehouse, deliver
):
    risk_by_day = {TUE: "HIGH", WED: None}
    customers = [
        {"customer_id": 1, "risk_category": risk, "extract_date": day}
        for day, risk in risk_by_day.items()
    ]
    feed = RiskTotalsFeed(
        warehouse, make_sources(crm_customers=customers)["crm_customers"]
    )
    drain(feed, deliver("payments", make_payment(1, WED), make_payment(2, TUE)))
    drain_with_crash_before_checkpoint(
        feed,
        deliver(
            "payments",
            make_payment(2, TUE),
            make_payment(3, TUE, amount=30),
            make_payment(4, amount=None),
        ),
    )
    assert rows(feed.read()) == [
        (20250106, None, 1, 0, None),
        (20250107, 3, 2, 40, 30),
        (20250108, 0, 1, 10, 10),
    ]


def test_older_account_row_does_not_overwrite_newer_row(warehouse, deliver):
    def make_account(account_id, day, iban):
        return {"account_id": account_id, "extract_date": day, "iban": iban}

    feed = LatestAccountsFeed(warehouse)
    drain(
        feed,
        deliver("bank_accounts", make_account(1, WED, None), make_account(2, TUE, "b")),
    )
    late_records = [
        make_account(1, MON, "old"),
        make_account(2, WED, "new"),
        make_account(3, MON, "c"),
    ]
    drain_with_crash_before_checkpoint(feed, deliver("bank_accounts", *late_records))
    assert rows(feed.read(), "account_id", "iban", "extract_date") == [
        (1, None, WED),
        (2, "new", WED),
        (3, "c", MON),
    ]


def test_address_history_is_built_from_partial_extracts(warehouse, deliver):
    def make_customers(*snapshots):
        return [
            {"customer_id": customer_id, "extract_date": day, "city": city}
            for customer_id, day, city in snapshots
        ]

    feed = AddressHistoryFeed(warehouse)
    drain(feed, deliver("crm_customers", *make_customers((1, MON, "A"))))
    second_batch = make_customers(
        (1, MON, "A"), (2, MON, "X"), (1, TUE, "B"), (1, WED, "A"), (2, WED, "X")
    )
    drain_with_crash_before_checkpoint(feed, deliver("crm_customers", *second_batch))
    assert rows(feed.read(), "customer_id", "valid_from", "valid_until", "city") == [
        (1, MON, MON, "A"),
        (1, TUE, TUE, "B"),
        (1, WED, OPEN, "A"),
        (2, MON, OPEN, "X"),
    ]


def test_loan_joins_to_account_regardless_of_arrival_order(warehouse, deliver):
    def make_combined_stream(loans, accounts):
        loans = [
            {"loan_id": loan_id, "account_id": account_id, "extract_date": day}
            for loan_id, account_id, day in loans
        ]
        accounts = [
            {"account_id": account_id, "branch_id": account_id, "extract_date": day}
            for account_id, day in accounts
        ]
        return union_loan_and_account_streams(
            deliver("loans", *loans), deliver("bank_accounts", *accounts)
        )

    feed = LoanFactFeed(warehouse)
    drain(
        feed,
        make_combined_stream(
            loans=[(1, 10, MON), (3, None, MON)], accounts=[(20, MON)]
        ),
    )
    assert rows(feed.read()) == []
    drain_with_crash_before_checkpoint(
        feed,
        make_combined_stream(
            loans=[(1, 10, MON), (2, 20, MON), (2, 20, TUE)],
            accounts=[(10, MON), (20, MON)],
        ),
    )
    assert rows(feed.read(), "loan_id", "date_id", "branch_id") == [
        (1, 20250106, 10),
        (2, 20250106, 20),
    ]


def test_totals_remain_correct_with_new_checkpoint_location(
    warehouse, deliver, tmp_path
):
    feed = ChannelTotalsFeed(warehouse)
    drain(feed, deliver("payments", make_payment(1)))
    deliver("payments", make_payment(2))
    writer = read_source_stream(
        warehouse.spark, str(tmp_path / "payments"), "payments"
    ).writeStream.foreachBatch(feed.store)
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "elsewhere")
    ).awaitTermination()
    assert rows(feed.read(), "payment_count") == [(2,)]


@pytest.mark.parametrize(
    ("make_feed", "tables"),
    [
        (LatestAccountsFeed, ["bank_accounts"]),
        (AddressHistoryFeed, ["crm_customers"]),
        (ChannelTotalsFeed, ["payments"]),
        (LoanFactFeed, ["loans", "bank_accounts"]),
    ],
)
def test_small_batch_does_not_rewrite_large_table(
    make_sources, warehouse, make_feed, tables
):
    def make_batch(keys, day):
        sources = make_sources(
            bank_accounts=[{"account_id": key, "extract_date": MON} for key in keys],
            loans=[
                {"loan_id": key, "account_id": key, "extract_date": MON} for key in keys
            ],
            crm_customers=[
                {"customer_id": key, "city": str(day), "extract_date": day}
                for key in keys
            ],
            payments=[make_payment(key, channel_id=key) for key in keys],
        )
        return (
            union_loan_and_account_streams(*sources.read(*tables))
            if len(tables) > 1
            else sources[tables[0]]
        )

    feed = make_feed(warehouse)
    feed.store(make_batch(range(3000), MON), 0)
    mtimes_before = get_file_mtimes(warehouse.root)
    feed.store(make_batch(range(2995, 3005), TUE), 1)
    mtimes_after = get_file_mtimes(warehouse.root)

    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        sum(
            pq.read_metadata(f"{warehouse.root}/{path}").num_rows
            for path in mtimes_after.keys() - mtimes_before.keys()
        )
        <= 20
    )
    assert feed.read().count() == (3010 if make_feed is AddressHistoryFeed else 3005)
