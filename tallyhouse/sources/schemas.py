"""Schemas of the operational source tables.

The core system keeps only its current state, so most tables are extracted as a full snapshot on
each load date, identified by ``extract_date``. A row may be delivered more than once: rows with
the same id and ``extract_date``, or the same ``payment_id``, are duplicates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
AMOUNT_TOTAL = DecimalType(28, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ADDRESS_FIELDS = {
    "country_id": BIGINT,
    "region": TEXT,
    "city": TEXT,
    "street": TEXT,
    "street_nr": TEXT,
    "building": TEXT,
    "apt": INT,
    "postal_code": TEXT,
    "last_update": DATE,
}

SOURCE_SCHEMAS = {
    "payments": build_schema(
        payment_id=BIGINT,
        transaction_date=DATE,
        customer_id=BIGINT,
        account_id=BIGINT,
        branch_id=BIGINT,
        channel_id=BIGINT,
        payment_type_id=BIGINT,
        counterparty_bank_id=BIGINT,
        counterparty_name=TEXT,
        counterparty_account=TEXT,
        amount=AMOUNT,
        commission=AMOUNT,
        status=TEXT,
        posted_at=TIMESTAMP,
    ),
    "bank_accounts": build_schema(
        account_id=BIGINT,
        iban=TEXT,
        customer_id=BIGINT,
        branch_id=BIGINT,
        currency_id=BIGINT,
        account_type_id=BIGINT,
        interest_type_id=BIGINT,
        opening_date=DATE,
        closing_date=DATE,
        current_balance=AMOUNT,
        extract_date=DATE,
    ),
    "crm_customers": build_schema(
        customer_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        cnp_cui=TEXT,
        customer_type=TEXT,
        risk_category=TEXT,
        kyc_date=TEXT,
        relationship_manager_id=BIGINT,
        **_ADDRESS_FIELDS,
        extract_date=DATE,
    ),
    "loans": build_schema(
        loan_id=BIGINT,
        account_id=BIGINT,
        customer_id=BIGINT,
        loan_officer_id=BIGINT,
        next_payment_date=DATE,
        loan_amount=AMOUNT,
        principal_paid=AMOUNT,
        interest_paid=AMOUNT,
        principal_past_due=AMOUNT,
        interest_past_due=AMOUNT,
        extract_date=DATE,
    ),
    "deposits": build_schema(
        deposit_id=BIGINT,
        account_id=BIGINT,
        interest_accrued=AMOUNT,
        extract_date=DATE,
    ),
    "employees": build_schema(
        employee_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        phone_number=TEXT,
        email=TEXT,
        department_id=BIGINT,
        termination_date=DATE,
        **_ADDRESS_FIELDS,
        extract_date=DATE,
    ),
    "branches": build_schema(
        branch_id=BIGINT,
        branch_name=TEXT,
        manager_id=BIGINT,
        status=TEXT,
        **_ADDRESS_FIELDS,
        extract_date=DATE,
    ),
    "partner_banks": build_schema(
        bank_id=BIGINT,
        bank_name=TEXT,
        swift_code=TEXT,
        country_id=BIGINT,
        extract_date=DATE,
    ),
    "bank_departments": build_schema(
        department_id=BIGINT,
        department_name=TEXT,
        department_desc=TEXT,
        active=TEXT,
        extract_date=DATE,
    ),
    "reference_codes": build_schema(
        code_id=BIGINT,
        code_list=TEXT,
        code_value=TEXT,
        code_name=TEXT,
        code_description=TEXT,
        extract_date=DATE,
    ),
    "account_types": build_schema(
        account_type_id=BIGINT,
        type_category=TEXT,
    ),
    "etl_log": build_schema(
        process_name=TEXT,
        execution_date=TIMESTAMP,
        records_processed=BIGINT,
        status=TEXT,
        error_message=TEXT,
        details=TEXT,
        created_at=TIMESTAMP,
    ),
}
