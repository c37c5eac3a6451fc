"""Tests for dimension load atomicity, restarts and history repair. All personal data is synthetic."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhouse.errors import (
    LoadError,
    MissingColumnError,
    OutOfOrderLoadError,
    InvalidDatesError,
)
from tallyhouse.functions.dates import OPEN_END_DATE as OPEN
from tallyhouse.jobs.dimensions import (
    get_release_changes,
    load_dimensions,
    merge_extracts,
    get_pending_days,
    write_dimension,
)
from tallyhouse.jobs.late_extract import apply_late_extract
from tallyhouse.operators.scd2 import LoadDays, apply_changes
from tallyhouse.plans.alternative_dimensions import (
    INCREMENTAL_ADDRESSES,
    DELETION_AWARE_ADDRESSES,
    CUSTOMER_ADDRESSES,
    KEYED_ADDRESSES,
    REPAIRED_DIMENSIONS,
    STABLE_ACCOUNTS,
)
from tallyhouse.plans.dimensions import (
    ACCOUNT,
    CUSTOMER,
    CUSTOMER_TYPE,
    RISK_CATEGORY,
    UNREADABLE_KYC_DATES,
)
from tallyhouse.sinks.files import list_names
from tallyhouse.sinks.releases import Draft
from tallyhouse.sinks.scratch import get_checkpoint_root
from tests.support import get_file_mtimes, rows

MON, TUE, WED, THU = (date(2025, 1, day) for day in (6, 7, 8, 9))
TABLES = (CUSTOMER, ACCOUNT)


def customer(day, customer_id=1, **columns):
    return {"customer_id": customer_id, "extract_date": day, **columns}


@pytest.fixture
def sources(make_sources):
    return make_sources(
        crm_customers=[
            customer(day, last_name=name)
            for day, name in ((MON, "A"), (TUE, "B"), (WED, "C"))
        ],
        bank_accounts=[
            {"account_id": 1, "closing_date": MON, "extract_date": day}
            for day in (MON, TUE, WED)
        ],
    )


def read_dimensions(warehouse):
    return {
        name: rows(warehouse.dimension(name))
        for name in warehouse.dimensions.latest().tables
    }


def get_run_statuses(warehouse):
    return [
        status for _, status in rows(warehouse.run_log.read(), "created_at", "status")
    ]


def test_logs_start_and_end_for_each_day(sources, warehouse):
    load_dimensions(sources, warehouse, [MON, TUE], TABLES)
    log_df = warehouse.run_log.read()
    assert rows(
        log_df,
        "process_name",
        "records_processed",
        "status",
        "error_message",
        "details",
    ) == [
        ("ETL LOAD", 0, "END", "END", "Ended load for 2025-01-06"),
        ("ETL LOAD", 0, "END", "END", "Ended load for 2025-01-07"),
        ("ETL LOAD", 0, "START", "START", "Started load for 2025-01-06"),
        ("ETL LOAD", 0, "START", "START", "Started load for 2025-01-07"),
    ]
    assert get_pending_days(sources, warehouse.dimensions, TABLES) == [WED]


@pytest.mark.parametrize(
    ("accounts", "message"),
    [
        ([{"account_id": None}], "Null business key"),
        (
            [{"account_id": 1, "iban": "X"}, {"account_id": 1, "iban": "Y"}],
            "Conflicting rows",
        ),
    ],
)
def test_invalid_business_key_leaves_all_tables_unchanged(
    sources, make_sources, warehouse, accounts, message
):
    load_dimensions(sources, warehouse, [MON], TABLES)
    rows_before = read_dimensions(warehouse)
    mtimes_before = get_file_mtimes(warehouse.dimensions.root)

    invalid_sources = make_sources(
        crm_customers=[customer(TUE, last_name="B")],
        bank_accounts=[row | {"extract_date": TUE} for row in accounts],
    )
    with pytest.raises(LoadError, match=f"Dimension load failed: .*{message}"):
        load_dimensions(invalid_sources, warehouse, [TUE], TABLES)
    assert (read_dimensions(warehouse), get_file_mtimes(warehouse.dimensions.root)) == (
        rows_before,
        mtimes_before,
    )
    assert get_run_statuses(warehouse) == ["START", "END", "START", "FAILED"]


def test_rejects_source_with_missing_column(sources, warehouse):
    path = f"{sources.root}/crm_customers.parquet"
    pq.write_table(pq.read_table(path).drop_columns("last_name"), path)
    with pytest.raises(
        MissingColumnError, match="crm_customers lacks these columns: last_name"
    ):
        load_dimensions(sources, warehouse, [MON], TABLES)


def test_invalid_date_fails_strict_load_and_is_recorded_by_lenient_load(
    make_sources, warehouse
):
    sources = make_sources(
        crm_customers=[customer(MON, kyc_date="n/a")] * 2 + [customer(TUE, kyc_date="")]
    )
    tables = (CUSTOMER, UNREADABLE_KYC_DATES)
    with pytest.raises(InvalidDatesError) as exc_info:
        load_dimensions(sources, warehouse, [MON], tables, strict=True)
    assert (
        exc_info.value.bad_rows,
        read_dimensions(warehouse),
        get_run_statuses(warehouse),
    ) == (1, {}, ["START", "FAILED"])

    for day in (MON, TUE, TUE):
        load_dimensions(sources, warehouse, [day], tables)
    assert rows(warehouse.dimension("unreadable_kyc_dates")) == [
        (1, "", TUE),
        (1, "n/a", MON),
    ]
    assert rows(warehouse.dimension("dim_customer"), "last_kyc_date") == [(None,)]


def test_interrupted_load_is_restartable_and_idempotent(sources, warehouse):
    committed_release = load_dimensions(sources, warehouse, [MON, TUE], TABLES)
    rows_before = read_dimensions(warehouse)
    write_dimension(Draft(committed_release), CUSTOMER, sources, LoadDays([WED]))
    assert read_dimensions(warehouse) == rows_before

    expected = {table.name: rows(table.history(sources)) for table in TABLES}
    for _ in range(2):
        load_dimensions(sources, warehouse, [WED], TABLES)
        assert read_dimensions(warehouse) == expected


def test_rerun_applies_corrected_extract(sources, make_sources, warehouse):
    for day in (MON, TUE):
        merge_extracts(sources, warehouse.dimensions, [day], [CUSTOMER])
    corrected_sources = make_sources(crm_customers=[customer(TUE, last_name="A")])
    merge_extracts(corrected_sources, warehouse.dimensions, [TUE], [CUSTOMER])
    assert rows(
        warehouse.dimension("dim_customer"), "surname", "valid_from", "valid_until"
    ) == [("A", MON, OPEN)]


def test_rerun_preserves_versions_when_extract_is_purged(
    sources, make_sources, warehouse
):
    for day in (MON, TUE):
        release = merge_extracts(sources, warehouse.dimensions, [day], [CUSTOMER])
    assert (
        merge_extracts(make_sources(), warehouse.dimensions, [TUE], [CUSTOMER])
        == release
    )


def test_rerun_of_last_catch_up_day_requires_earlier_extracts(
    sources, make_sources, warehouse
):
    merge_extracts(sources, warehouse.dimensions, [MON, TUE, WED], [STABLE_ACCOUNTS])
    rows_before = read_dimensions(warehouse)
    merge_extracts(sources, warehouse.dimensions, [WED], [STABLE_ACCOUNTS])
    assert read_dimensions(warehouse) == rows_before

    purged_sources = make_sources(
        bank_accounts=[{"account_id": 1, "extract_date": WED}]
    )
    with pytest.raises(LoadError, match="are gone"):
        merge_extracts(purged_sources, warehouse.dimensions, [WED], [STABLE_ACCOUNTS])


@pytest.mark.parametrize("days", [[MON], [TUE], [TUE, THU]])
def test_rejects_out_of_order_load(sources, warehouse, days):
    merge_extracts(sources, warehouse.dimensions, [MON, WED], [STABLE_ACCOUNTS])
    with pytest.raises(OutOfOrderLoadError):
        merge_extracts(sources, warehouse.dimensions, days, [STABLE_ACCOUNTS])


def test_mistyped_date_loads_nothing_and_does_not_block_later_loads(sources, warehouse):
    for day in (date(2052, 1, 6), MON, date(2052, 1, 7)):
        load_dimensions(sources, warehouse, [day], TABLES)
    assert rows(warehouse.dimension("dim_customer"), "surname") == [("A",)]
    assert get_pending_days(sources, warehouse.dimensions, TABLES) == [TUE, WED]


def test_missing_customer_extract_does_not_delete_customers(sources, warehouse):
    monday_only = sources.using(crm_customers=sources.on_days([MON])["crm_customers"])
    for day in (MON, TUE, THU):
        merge_extracts(
            monday_only,
            warehouse.dimensions,
            [day],
            (DELETION_AWARE_ADDRESSES, ACCOUNT),
        )
    assert rows(
        warehouse.dimension(DELETION_AWARE_ADDRESSES.name), "valid_until", "end_reason"
    ) == [(OPEN, None)]


@pytest.mark.parametrize(("skip_missed", "surnames"), [(False, "ABC"), (True, "AC")])
def test_next_load_includes_missed_extract_unless_skipped(
    sources, warehouse, skip_missed, surnames
):
    for day in (MON, WED):
        load_dimensions(sources, warehouse, [day], [CUSTOMER], skip_missed=skip_missed)
    assert rows(warehouse.dimension("dim_customer"), "surname") == [
        (name,) for name in surnames
    ]
    assert (
        get_run_statuses(warehouse).count("START")
        == get_run_statuses(warehouse).count("END")
        == len(surnames)
    )


def test_release_changes_keep_replica_in_sync(sources, make_sources, warehouse):
    def make_corrected_sources(last_name):
        return make_sources(crm_customers=[customer(TUE, last_name=last_name)])

    loads = [
        (sources, MON, [("INSERT", "A", MON, OPEN)]),
        (sources, TUE, [("INSERT", "B", TUE, OPEN), ("UPDATE", "A", MON, MON)]),
        (make_corrected_sources("X"), TUE, [("UPDATE", "X", TUE, OPEN)]),
        (
            make_corrected_sources("A"),
            TUE,
            [("DELETE", "X", TUE, OPEN), ("UPDATE", "A", MON, OPEN)],
        ),
    ]
    replica_df = CUSTOMER.history(sources).limit(0)
    for extracts, day, expected in loads:
        release = merge_extracts(extracts, warehouse.dimensions, [day], [CUSTOMER])
        changes_df = get_release_changes(release, CUSTOMER)
        assert (
            rows(changes_df, "action", "surname", "valid_from", "valid_until")
            == expected
        )
        replica_df = apply_changes(replica_df, changes_df, CUSTOMER.rule.key)
        assert rows(replica_df) == rows(release.read(CUSTOMER.name))


def test_committed_load_cleans_up_checkpoints(spark, sources, warehouse):
    checkpoints_before = list_names(spark, get_checkpoint_root(spark))
    for day in (MON, TUE):
        merge_extracts(
            sources,
            warehouse.dimensions,
            [day],
            (KEYED_ADDRESSES, INCREMENTAL_ADDRESSES),
        )
    assert list_names(spark, get_checkpoint_root(spark)) == checkpoints_before


def test_rejects_subset_of_previously_loaded_tables(sources, warehouse):
    merge_extracts(sources, warehouse.dimensions, [MON], TABLES)
    with pytest.raises(LoadError, match="other tables or rules"):
        merge_extracts(sources, warehouse.dimensions, [TUE], [CUSTOMER])


@pytest.fixture
def coded_customers(make_sources):
    types = ["SME", "INDIVIDUAL", "CORPORATE", "SME", "SME", None]
    risks = ["LOW", "MEDIUM", "HIGH", "VERY_HIGH", "VERYHIGH", None]
    customers = [
        customer(MON, i, customer_type=types[i], risk_category=risks[i])
        for i in range(len(types))
    ]
    return make_sources(crm_customers=customers)


def get_dimension_members(dimension, sources):
    return [row[:3] for row in rows(dimension.history(sources))]


def test_standard_lookups_assign_ids_by_ranking_distinct_codes(coded_customers):
    assert get_dimension_members(CUSTOMER_TYPE, coded_customers) == [
        (1, "Corporate", "Large corporate entity"),
        (2, "Individual", "Individual customer"),
        (3, "Sme", "Small and medium enterprise"),
        (4, None, "Other customer type"),
    ]
    assert get_dimension_members(RISK_CATEGORY, coded_customers) == [
        (1, "High", "High credit risk"),
        (2, "Low", "Low credit risk"),
        (3, "Medium", "Medium credit risk"),
        (4, "Veryhigh", "Very high credit risk"),
        (5, "Very_High", "Undefined risk"),
        (6, None, "Undefined risk"),
    ]


def test_repaired_lookup_ids_match_customer_foreign_keys(coded_customers):
    (risk_dim,) = (
        dimension
        for dimension in REPAIRED_DIMENSIONS
        if dimension.name == RISK_CATEGORY.name
    )
    assert get_dimension_members(risk_dim, coded_customers) == [
        (0, "Other", "Undefined risk"),
        (1, "Low", "Low credit risk"),
        (2, "Medium", "Medium credit risk"),
        (3, "High", "High credit risk"),
        (4, "Very_High", "Very high credit risk"),
    ]


def test_repaired_customer_dimension_maps_both_very_high_risk_spellings(
    coded_customers,
):
    (customer_dim,) = (
        dimension
        for dimension in REPAIRED_DIMENSIONS
        if dimension.name == CUSTOMER.name
    )
    assert rows(customer_dim.history(coded_customers), "risk_category_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
        (4,),
    ]


def test_late_extract_reuses_unaffected_closed_versions(make_sources, warehouse):
    sources = make_sources(
        crm_customers=[customer(day, city=str(day)) for day in (MON, TUE, WED, THU)]
    )
    store = warehouse.store("addresses")
    name = CUSTOMER_ADDRESSES.name
    _, tue_release, thu_release = (
        merge_extracts(sources, store, [day], [CUSTOMER_ADDRESSES])
        for day in (MON, TUE, THU)
    )
    apply_late_extract(sources, store, CUSTOMER_ADDRESSES, WED)
    assert (
        store.latest().folders(name).keys() & thu_release.folders(name)
        == tue_release.tables[name].settled.keys()
    )
    assert rows(store.latest().read(name)) == rows(CUSTOMER_ADDRESSES.history(sources))


def test_late_extract_repairs_history_idempotently(make_sources, warehouse):
    cities = {1: "AAAA", 2: "ABAA", 3: "ABBC", 4: "-BB-", 5: "AB--", 6: "A-BB"}
    sources = make_sources(
        crm_customers=[
            customer(day, customer_id, city=city)
            for customer_id, daily_cities in cities.items()
            for day, city in zip((MON, TUE, WED, THU), daily_cities, strict=True)
            if city != "-"
        ]
    )
    store = warehouse.store("addresses")
    name = CUSTOMER_ADDRESSES.name
    for day in (MON, WED):
        merge_extracts(sources, store, [day], [CUSTOMER_ADDRESSES])

    monday_purged = sources.using(
        crm_customers=sources.on_days([TUE, WED, THU])["crm_customers"]
    )
    assert rows(apply_late_extract(monday_purged, store, CUSTOMER_ADDRESSES, TUE)) == [
        (2, MON, "UPDATE", OPEN, MON),
        (2, TUE, "INSERT", None, TUE),
        (2, WED, "INSERT", None, OPEN),
        (3, MON, "UPDATE", TUE, MON),
        (3, TUE, "INSERT", None, OPEN),
        (3, WED, "DELETE", OPEN, None),
        (4, TUE, "INSERT", None, OPEN),
        (4, WED, "DELETE", OPEN, None),
        (5, MON, "UPDATE", OPEN, MON),
        (5, TUE, "INSERT", None, OPEN),
    ]
    repaired_release = store.latest()
    assert rows(apply_late_extract(sources, store, CUSTOMER_ADDRESSES, TUE)) == []
    assert store.latest() == repaired_release

    next_release = merge_extracts(sources, store, [THU], [CUSTOMER_ADDRESSES])
    assert rows(next_release.read(name)) == rows(CUSTOMER_ADDRESSES.history(sources))
