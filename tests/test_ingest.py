"""Tests for ingesting delimited customer files. All names and malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.errors import MissingColumnError
from tallyhouse.jobs.ingest import LANDED, REJECTED, ingest_customers
from tallyhouse.sources.delimited import write_extract_files
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tests.support import rows

COLUMNS = SOURCE_SCHEMAS["crm_customers"].names[:-1]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  a ",
    '"',
    '""',
    '",',
    "a,b",
    "\\",
    '\\"',
    "a\\",
    "\\N",
    "null",
    "#",
    "\t",
]
EDGE_CASE_STRINGS += [
    "\n",
    "\r",
    "a\r\nb",
    "a\n\nb\n",
    "\x00",
    "\ufeffa",
    "e\u0301😀",
    "x" * 100_000,
]


def write_csv_extract(base_dir, day, header, *records):
    extract_dir = base_dir / f"extract_date={day}"
    extract_dir.mkdir(parents=True)
    lines = [
        header,
        *([record.get(name.lower(), "") for name in header] for record in records),
    ]
    (extract_dir / "part.csv").write_text(
        "".join(",".join(line) + "\n" for line in lines)
    )


def test_round_trip_preserves_edge_case_strings(make_sources, warehouse, tmp_path):
    records = [
        {
            "customer_id": i,
            "first_name": text,
            "postal_code": text,
            "apt": i,
            "last_update": day,
            "extract_date": day,
        }
        for i, text in enumerate(EDGE_CASE_STRINGS)
        for day in (date(2025, 1, 1), date(2025, 1, 1), date(1500, 2, 28))
    ]
    customers_df = make_sources(crm_customers=records)["crm_customers"]
    write_extract_files(customers_df, str(tmp_path / "inbox"))

    assert (
        next((tmp_path / "inbox").glob("*/*.csv"))
        .read_text()
        .startswith("CUSTOMER_ID,FIRST_NAME,")
    )
    assert rows(
        ingest_customers(str(tmp_path / "inbox"), warehouse).read(LANDED)
    ) == rows(customers_df.distinct())


def test_columns_match_by_name_in_any_case_and_order(warehouse, tmp_path):
    record = {"customer_id": "1", "city": "Town", "kyc_date": "2024-1-5", "extra": "x"}
    write_csv_extract(
        tmp_path / "inbox",
        "2025-01-01",
        [name.title() for name in reversed(COLUMNS)],
        record,
    )
    write_csv_extract(tmp_path / "inbox", "2025-01-02", ["EXTRA", *COLUMNS], record)
    landed_df = ingest_customers(str(tmp_path / "inbox"), warehouse).read(LANDED)
    assert rows(landed_df, "customer_id", "city", "kyc_date", "extract_date") == [
        (1, "Town", date(2024, 1, 5), date(2025, 1, day)) for day in (1, 2)
    ]


def test_invalid_rows_are_quarantined_and_redelivery_overwrites_extract(
    warehouse, tmp_path
):
    records = [{"customer_id": "1"}, {"customer_id": "2", "kyc_date": '""'}]
    records += [{"customer_id": "3", "apt": "x"}, {"city": "T"}]
    write_csv_extract(tmp_path / "first", "2025-01-01", COLUMNS, *records)
    first_release = ingest_customers(str(tmp_path / "first"), warehouse)
    assert rows(first_release.read(LANDED), "customer_id") == [(1,)]
    assert rows(
        first_release.read(REJECTED), "customer_id", "reason", "rejected_text"
    ) == [
        (None, "NO_CUSTOMER_ID", None),
        (2, "BAD_KYC_DATE", ""),
        (3, "MALFORMED_LINE", "3,,,,,,,,,,,,,,x,,"),
    ]

    write_csv_extract(tmp_path / "second", "2025-01-01", COLUMNS, {"customer_id": "9"})
    second_release = ingest_customers(str(tmp_path / "second"), warehouse)
    assert (
        rows(second_release.read(LANDED), "customer_id"),
        rows(second_release.read(REJECTED)),
    ) == ([(9,)], [])


def test_missing_column_fails_ingest(warehouse, tmp_path):
    write_csv_extract(tmp_path / "inbox", "2025-01-01", COLUMNS, {"customer_id": "1"})
    write_csv_extract(
        tmp_path / "inbox",
        "2025-01-02",
        [name for name in COLUMNS if name != "city"],
        {"customer_id": "1"},
    )
    with pytest.raises(
        MissingColumnError, match="2025-01-02 lacks these columns: city"
    ):
        ingest_customers(str(tmp_path / "inbox"), warehouse)
    assert rows(warehouse.run_log.read(), "status") == [("FAILED",)]
