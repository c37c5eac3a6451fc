"""Generate a small synthetic banking dataset that covers edge cases while respecting key constraints.

Values are sampled from short lists, so ties, duplicates and reverted changes are common. Any non-key
column may be null, tables skip different extract dates, and some rows are duplicated.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse.sources.schemas import (
    AMOUNT,
    BIGINT,
    DATE,
    INT,
    SOURCE_SCHEMAS,
    TEXT,
    TIMESTAMP,
)

EXTRACT_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2024-11-20",
        "2025-01-01",
        "2025-01-15",
        "2025-01-16",
        "2025-02-01",
        "2025-03-01",
        "2025-04-01",
    )
]

_IBANS = [f"XX{i:02}" for i in range(70)]
# Daylight saving time starts in New York on this date, so clocks jump from 02:00 to 03:00.
_DST_TRANSITION = datetime(2025, 3, 9, 1, 55)

_VALUES_BY_TYPE = {
    BIGINT: [0, 1, 1, 2, 3, 99],
    INT: [0, 1],
    TEXT: [
        "Ana",
        "ana",
        " Ana ",
        "",
        "Ștefan",
        "ȘTEFAN",
        "e\u0301",
        "é",
        'a,"b"\\\nc',
        "😀",
    ],
    AMOUNT: [
        Decimal(text)
        for text in ("0", "0.01", "5", "120.5", "-7.25", "-300", "9999999999999999.99")
    ],
    DATE: [
        date(1970, 1, 1),
        date(2052, 1, 1),
        *EXTRACT_DAYS,
        *(day - timedelta(days=1) for day in EXTRACT_DAYS),
    ],
    TIMESTAMP: [
        datetime(2025, 1, 15, 23, 59, 59, 999_999),
        *(datetime(2025, 1, day) for day in (16, 18, 19)),
        *(
            _DST_TRANSITION + timedelta(seconds=seconds)
            for seconds in (0, 600, 1200.000001, 3800, 3960)
        ),
    ],
}

_VALUES_BY_COLUMN = {
    "account_id": [1] * 25 + list(range(-3, 50)),
    "customer_id": [1] * 20 + list(range(-1, 45)),
    "iban": ["", *_IBANS],
    "counterparty_account": ["", " ", "xx 01", "ß", *["XX01"] * 20, *_IBANS],
    "cnp_cui": ["", "", *map(str, range(40))],
    "customer_type": [
        "INDIVIDUAL",
        "SME",
        "CORPORATE",
        "SME ",
        "NON-PROFIT",
        "",
        "2nd_éTAGE",
    ],
    "risk_category": ["LOW", "MEDIUM", "HIGH", "VERY_HIGH", "VERYHIGH", "low"],
    "kyc_date": ["2024-01-05", "2024-1-5", "2024-02-29"],
    "active": ["Y", "N", "n"],
    "type_category": ["LOAN", "DEPOSIT", "CURRENT"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)

    def generate_row(table: str, **choices: list) -> dict:
        return {
            field.name: (
                None
                if rng.random() < 0.08
                else rng.choice(
                    choices.get(field.name)
                    or _VALUES_BY_COLUMN.get(field.name)
                    or _VALUES_BY_TYPE[field.dataType]
                )
            )
            for field in SOURCE_SCHEMAS[table]
        }

    def generate_extracts(
        table: str, num_keys: int, skip_index: int | None = None, **choices: list
    ) -> list[dict]:
        key_column = SOURCE_SCHEMAS[table].names[0]
        records = []
        for key in range(num_keys):
            state = generate_row(table, **choices)
            for i, day in enumerate(EXTRACT_DAYS):
                state |= {
                    name: value
                    for name, value in generate_row(table, **choices).items()
                    if rng.random() < 0.15
                }
                if i != skip_index and rng.random() < 0.85:
                    records.append(state | {key_column: key, "extract_date": day})
        return records

    customers = generate_extracts("crm_customers", 40)
    selected_customers = [
        row
        for row in customers
        if row["extract_date"] in (EXTRACT_DAYS[0], EXTRACT_DAYS[4])
    ]
    for customer, malformed_date in zip(
        selected_customers,
        ("", "2023-02-29", "2024-01-05\n", " 2024-01-05", "2024"),
        strict=False,
    ):
        customer["kyc_date"] = malformed_date

    statuses = ["COMPLETED"] * 12 + ["FAILED", "completed", " COMPLETED "]
    tables = {
        "crm_customers": customers,
        "bank_accounts": generate_extracts(
            "bank_accounts", 60, closing_date=[None] * 20 + _VALUES_BY_TYPE[DATE]
        ),
        "loans": generate_extracts("loans", 60, skip_index=1),
        "deposits": generate_extracts("deposits", 50, skip_index=3),
        "employees": generate_extracts("employees", 12, skip_index=0),
        "branches": generate_extracts(
            "branches", 6, skip_index=6, status=["ACTIVE", "INACTIVE", "inactive"]
        ),
        "partner_banks": generate_extracts("partner_banks", 4, skip_index=6),
        "bank_departments": generate_extracts("bank_departments", 6),
        "reference_codes": [
            code | {"code_list": name}
            for name in (
                "COUNTRY",
                "CHANNEL",
                "PAYMENT_TYPE",
                "INTEREST_TYPE",
                "CURRENCY",
                "country",
            )
            for code in generate_extracts("reference_codes", 3)
        ],
        "payments": [
            generate_row("payments", status=statuses)
            | {"payment_id": i, "posted_at": rng.choice(_VALUES_BY_TYPE[TIMESTAMP])}
            for i in range(900)
        ],
        "etl_log": [
            {
                "process_name": process,
                "execution_date": rng.choice(_VALUES_BY_TYPE[TIMESTAMP]),
                "records_processed": rng.randrange(9),
                "status": rng.choice(
                    ["SUCCESS", "SUCCESS", "FAILED", "END", "success"]
                ),
                "details": details,
            }
            for day in _VALUES_BY_TYPE[DATE]
            for process, details in (
                (
                    "fact_account_balance_daily_load",
                    f"Loaded account balances for {day} | Accounts: 3",
                ),
                ("fact_loans_daily_load", f"Loaded loan facts for {day}"),
            )
        ],
    }
    tables_with_duplicates = {
        name: records + rng.choices(records, k=len(records) // 5)
        for name, records in tables.items()
    }
    categories = enumerate([*_VALUES_BY_COLUMN["type_category"], None])
    return tables_with_duplicates | {
        "account_types": [
            {"account_type_id": i, "type_category": name} for i, name in categories
        ]
    }
