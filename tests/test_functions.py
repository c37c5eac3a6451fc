from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tallyhouse.functions import codes
from tallyhouse.functions.dates import (
    date_key,
    from_date_id,
    is_unreadable_date,
    parse_date,
    to_date_id,
)
from tallyhouse.functions.text import ascii_upper, title_case
from tallyhouse.operators.frames import create_local_df
from tallyhouse.plans.calendar import build_calendar
from tests.support import rows


def assert_maps(spark, column_fn, cases, input_type="string"):
    input_df = create_local_df(
        spark, [(value,) for value in cases], f"value {input_type}"
    )
    assert dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_date_keys(spark):
    assert_maps(
        spark,
        date_key,
        {date(2024, 2, 29): 20240229, date(9999, 12, 31): 99991231, None: None},
        "date",
    )
    assert to_date_id(date(2025, 1, 5)) == 20250105
    assert from_date_id(20250105) == date(2025, 1, 5)


def test_parse_date_accepts_only_complete_valid_dates(spark):
    valid_dates = {
        "2024-01-05": date(2024, 1, 5),
        "2024-1-5": date(2024, 1, 5),
        "0001-1-1": date(1, 1, 1),
        None: None,
    }
    # Synthetic, deliberately malformed dates.
    invalid_dates = [
        "",
        "2024",
        "2024-01",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "24-01-05",
        "2024-001-05",
    ]
    invalid_dates += [
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 tbc",
        "2024-01-05T10:00",
        "٢٠٢٤-01-05",
    ]
    assert_maps(spark, parse_date, valid_dates | dict.fromkeys(invalid_dates))
    assert_maps(
        spark,
        is_unreadable_date,
        dict.fromkeys(valid_dates, False) | dict.fromkeys(invalid_dates, True),
    )


def test_title_case_capitalizes_after_any_separator(spark):
    cases = {
        "VERY_HIGH": "Very_High",
        "NON-PROFIT": "Non-Profit",
        "SME ": "Sme ",
        "2ND éTAGE": "2nd Étage",
    }
    assert_maps(spark, title_case, cases | {"": "", None: None})


def test_ascii_upper_preserves_non_ascii_letters(spark):
    assert_maps(
        spark, ascii_upper, {"xx12": "XX12", "straße é": "STRAßE é", None: None}
    )


def test_codes_match_exactly(spark):
    assert_maps(
        spark,
        codes.customer_type_id,
        {"INDIVIDUAL": 1, "SME": 2, "CORPORATE": 3, "SME ": 0, None: 0},
    )
    assert_maps(
        spark,
        codes.risk_category_id,
        {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "VERY_HIGH": 4, "VERYHIGH": 0},
    )


def test_calendar(spark):
    days = {row[0]: row[1:] for row in rows(build_calendar(spark))}
    assert (len(days), min(days), max(days)) == (4018, 20200101, 20301231)
    assert sum(day[-1] for day in days.values()) == 132
    assert days[20240229] == (
        date(2024, 2, 29),
        2024,
        2,
        "Feb",
        "February ",
        5,
        "Thu",
        "Thursday ",
        1,
        "Q1",
        1,
    )
    assert days[20240505] == (
        date(2024, 5, 5),
        2024,
        5,
        "May",
        "May      ",
        1,
        "Sun",
        "Sunday   ",
        2,
        "Q2",
        0,
    )
