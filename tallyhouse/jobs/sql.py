"""Expected outputs of the batch jobs, expressed as DuckDB queries over the source tables."""

from __future__ import annotations

from tallyhouse.functions import codes
from tallyhouse.plans.sql import (
    ADDRESS,
    ADDRESS_NAMES,
    ACTIVE_ACCOUNTS,
    ALL_ADDRESSES,
    BOOKED_PAYMENTS,
    KYC_DATE,
    LOANS_WITH_ACCOUNTS,
    OPEN_END_DATE,
    RISK_ID,
    TYPE_ID,
    date_id,
    decode_sql,
    change_condition,
    history,
    latest,
    daily_replay_sql,
    stable_history_sql,
    total,
)

CUSTOMER_TRACKED = "name, surname, cnp_cui, customer_type_id, risk_category_id, last_kyc_date, nationality_id, relationship_manager_id"
_ACCOUNT = "account_id, iban AS account_iban, opening_date, closing_date, currency_id"
ACCOUNT_TRACKED = "account_iban, opening_date, closing_date, currency_id"
_EMPLOYEE = """employee_id, first_name AS employee_name, last_name AS employee_surname,
    phone_number AS employee_phone, email AS employee_email, department_id AS employee_dep_id"""
_EMPLOYEE_TRACKED = (
    "employee_name, employee_surname, employee_phone, employee_email, employee_dep_id"
)


def _code_lookup_sql(name: str, key: str, **columns: str) -> str:
    select_list = ", ".join(
        f"{source} AS {column}" for column, source in columns.items()
    )
    source = f"reference_codes WHERE code_list = '{name}'"
    return history(source, f"code_id AS {key}, {select_list}", key, ", ".join(columns))


def _codes_in_use_sql(code: str, descriptions: dict[str, str], default: str) -> str:
    is_word_start = rf"NOT regexp_matches((' ' || {code})[i], '[\pL\pN]')"
    initcap_chars = f"[if({is_word_start}, upper({code}[i]), lower({code}[i])) FOR i IN range(1, length({code}) + 1)]"
    return history(
        f"(SELECT DISTINCT {code}, extract_date FROM crm_customers)",
        f"""row_number() OVER (PARTITION BY extract_date ORDER BY {code} NULLS LAST) AS {code}_id,
        array_to_string({initcap_chars}, '') AS {code}_name, {decode_sql(code, descriptions, default)} AS {code}_description""",
        f"{code}_id",
        f"{code}_name, {code}_description",
    )


DIM_ADDRESS = history(
    ALL_ADDRESSES, "* EXCLUDE (extract_date)", "source_id, source_type", ADDRESS_NAMES
)
DIM_CUSTOMER = history(
    "crm_customers",
    f"""customer_id, first_name AS name, last_name AS surname, cnp_cui, {TYPE_ID} AS customer_type_id,
    {RISK_ID} AS risk_category_id, {KYC_DATE} AS last_kyc_date, customer_id AS address_id,
    country_id AS nationality_id, relationship_manager_id""",
    "customer_id",
    CUSTOMER_TRACKED,
)
DIM_ACCOUNT = history(
    "bank_accounts", _ACCOUNT, "account_id", ACCOUNT_TRACKED, "closing_date"
)
DIM_EMPLOYEES = history(
    "employees",
    f"{_EMPLOYEE}, employee_id AS employee_address_id",
    "employee_id",
    _EMPLOYEE_TRACKED,
    "termination_date",
)
_BRANCHES = (
    "branches",
    "branch_id, branch_name, branch_id AS address_id, manager_id",
    "branch_id",
    "branch_name, manager_id",
    "CASE status WHEN 'INACTIVE' THEN extract_date END",
)
_DEPARTMENTS = (
    "bank_departments",
    "department_id AS dep_id, department_name AS dep_name, department_desc AS dep_desc",
    "dep_id",
    "dep_name, dep_desc",
    "CASE active WHEN 'N' THEN extract_date END",
)
DIM_BRANCH = history(*_BRANCHES)
DIM_DEPARTMENTS = history(*_DEPARTMENTS)
DIM_BANK = history(
    "partner_banks",
    "* EXCLUDE (extract_date)",
    "bank_id",
    "bank_name, swift_code, country_id",
)
DIM_CUSTOMER_TYPE = _codes_in_use_sql(
    "customer_type", codes.CUSTOMER_TYPE_DESCRIPTIONS, codes.OTHER_CUSTOMER_TYPE
)
DIM_RISK_CATEGORY = _codes_in_use_sql(
    "risk_category", codes.RISK_CATEGORY_DESCRIPTIONS, codes.OTHER_RISK_CATEGORY
)
DIM_COUNTRY = _code_lookup_sql("COUNTRY", "country_id", country_name="code_name")
DIM_PMNT_CHANNEL = _code_lookup_sql(
    "CHANNEL",
    "channel_id",
    channel_name="code_name",
    channel_description="code_description",
)
DIM_PMNT_TYPE = _code_lookup_sql(
    "PAYMENT_TYPE",
    "pmnt_type_id",
    pmnt_type_name="code_name",
    pmnt_type_description="code_description",
)
DIM_INTEREST_TYPE = _code_lookup_sql(
    "INTEREST_TYPE",
    "intrst_type_id",
    intrst_type_code="code_value",
    intrst_percent="NULL::DECIMAL(9, 4)",
    intrst_period="code_description",
)
DIM_CURRENCY = _code_lookup_sql(
    "CURRENCY", "currency_id", currency_code="code_value", currency_name="code_name"
)

SCD2_STABLE_ACCOUNTS = stable_history_sql(
    "bank_accounts", _ACCOUNT, "account_id", ACCOUNT_TRACKED, "closing_date"
)
SCD2_STABLE_EMPLOYEES = stable_history_sql(
    "employees", _EMPLOYEE, "employee_id", _EMPLOYEE_TRACKED, "termination_date"
)
SCD2_MERGE_UNCHECKED_KEYS = history(
    "crm_customers",
    "cnp_cui, customer_id, last_name, risk_category",
    "cnp_cui",
    "last_name, risk_category",
)

_STAGED_ADDRESSES = f"customer_id, {ADDRESS}, extract_date AS valid_from, {OPEN_END_DATE} AS valid_until"
_TODAYS_ROW = "FROM staged s WHERE s.valid_from = h.d AND s.customer_id = h.customer_id"
_NONE_OPEN = f"NOT EXISTS (FROM ended h WHERE h.customer_id = s.customer_id AND h.valid_until = {OPEN_END_DATE})"
_UNLESS_CONFIRMED = daily_replay_sql(
    f"SELECT {_STAGED_ADDRESSES} FROM crm_customers",
    f"CASE WHEN h.valid_until = {OPEN_END_DATE} AND NOT EXISTS ({_TODAYS_ROW} AND NOT {change_condition(ADDRESS_NAMES)}) THEN d - 1 END",
    _NONE_OPEN,
)
SCD2_CLOSE_DELETED = f"""
    SELECT h.*, CASE WHEN c.customer_id IS NOT NULL THEN 'CHANGED' WHEN valid_until < {OPEN_END_DATE} THEN 'DELETED' END
        AS end_reason
    FROM ({_UNLESS_CONFIRMED}) h
    LEFT JOIN (SELECT DISTINCT customer_id, extract_date FROM crm_customers) c
        ON c.customer_id = h.customer_id AND c.extract_date = h.valid_until + 1"""

_ON_EDITS = daily_replay_sql(
    f"SELECT {_STAGED_ADDRESSES}, last_update FROM crm_customers",
    f"""CASE WHEN h.valid_until = {OPEN_END_DATE} AND EXISTS ({_TODAYS_ROW} AND {change_condition(ADDRESS_NAMES)} AND (
        s.last_update IS NULL OR s.last_update >= (SELECT day_before FROM loads WHERE loads.d = s.valid_from)))
        THEN d - 1 END""",
    _NONE_OPEN,
)
SCD2_INCREMENTAL_CAPTURE = f"SELECT * EXCLUDE (last_update) FROM ({_ON_EDITS})"

SCD2_SURROGATE_KEYS = f"""
    SELECT address_key, source_id, source_type, valid_from, valid_until,
        CAST(row_number() OVER owner AS INTEGER) AS version_nr, lag(address_key) OVER owner AS previous_key,
        valid_until = {OPEN_END_DATE} AS is_current
    FROM (SELECT *, row_number() OVER (ORDER BY valid_from, source_type, source_id) AS address_key FROM ({DIM_ADDRESS}))
    WINDOW owner AS (PARTITION BY source_id, source_type ORDER BY valid_from)"""

HISTORIES = {
    "dim_address": ("(source_id, source_type)", DIM_ADDRESS),
    "dim_customer": ("customer_id", DIM_CUSTOMER),
    "dim_account": ("account_id", DIM_ACCOUNT),
    "dim_customer_type": ("customer_type_id", DIM_CUSTOMER_TYPE),
    "dim_risk_category": ("risk_category_id", DIM_RISK_CATEGORY),
    "dim_employees": ("employee_id", DIM_EMPLOYEES),
    "dim_branch": ("branch_id", DIM_BRANCH),
    "dim_departments": ("dep_id", DIM_DEPARTMENTS),
    "dim_bank": ("bank_id", DIM_BANK),
    "dim_country": ("country_id", DIM_COUNTRY),
    "dim_pmnt_channel": ("channel_id", DIM_PMNT_CHANNEL),
    "dim_pmnt_type": ("pmnt_type_id", DIM_PMNT_TYPE),
    "dim_interest_type": ("intrst_type_id", DIM_INTEREST_TYPE),
    "dim_currency": ("currency_id", DIM_CURRENCY),
}


def _dimension_sizes_sql(**overrides: str) -> str:
    calendar_query = """
    SELECT 'dim_date' AS dimension, count(*) AS row_count, count(*) AS key_count, NULL::BIGINT AS open_count,
        NULL::DATE AS last_valid_from
    FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)"""
    history_queries = (
        f"""
    SELECT '{name}', count(*), count(DISTINCT {key}), count(*) FILTER (valid_until = {OPEN_END_DATE}), max(valid_from)
    FROM ({overrides.get(name, history_sql)})"""
        for name, (key, history_sql) in HISTORIES.items()
    )
    return " UNION ALL ".join([calendar_query, *history_queries])


def _ids_in_use_sql(code_id: str, key: str) -> str:
    """Build a query with one version per ID, valid from the first extract that uses it, since labels never change."""
    return f"""
    SELECT {code_id} AS {key}, min(extract_date) AS valid_from, {OPEN_END_DATE} AS valid_until FROM crm_customers GROUP BY 1"""


_EITHER_SPELLING = decode_sql(
    "risk_category", codes.RISK_CATEGORY_IDS | {"VERYHIGH": 4}, codes.UNKNOWN_CODE_ID
)

LOAD_DIMENSIONS = _dimension_sizes_sql()
LOAD_DIMENSIONS_REPAIRED = _dimension_sizes_sql(
    dim_customer=DIM_CUSTOMER.replace(RISK_ID, _EITHER_SPELLING),
    dim_account=SCD2_STABLE_ACCOUNTS,
    dim_employees=SCD2_STABLE_EMPLOYEES,
    dim_branch=stable_history_sql(*_BRANCHES),
    dim_departments=stable_history_sql(*_DEPARTMENTS),
    dim_customer_type=_ids_in_use_sql(TYPE_ID, "customer_type_id"),
    dim_risk_category=_ids_in_use_sql(_EITHER_SPELLING, "risk_category_id"),
)


def _filter_valid_days_sql(history_sql: str) -> str:
    """Rewrite a history query so that its source tables only include extract dates with no invalid rows."""
    for table in ("crm_customers", "branches", "employees"):
        filtered_source = f"(FROM {table} WHERE extract_date IN (SELECT load_date FROM attempts WHERE bad_rows = 0))"
        history_sql = history_sql.replace(f"FROM {table}", f"FROM {filtered_source}")
    return history_sql


DIMENSION_LOAD_ROLLBACK = f"""
    WITH attempts AS MATERIALIZED (
        SELECT extract_date AS load_date,
            count(DISTINCT customer_id) FILTER (kyc_date IS NOT NULL AND {KYC_DATE} IS NULL) AS bad_rows
        FROM crm_customers GROUP BY ALL),
    customers AS MATERIALIZED ({_filter_valid_days_sql(DIM_CUSTOMER)}),
    addresses AS MATERIALIZED ({_filter_valid_days_sql(DIM_ADDRESS)})
    SELECT load_date, if(bad_rows = 0, 'LOADED', 'FAILED') AS status, bad_rows,
        (SELECT count(*) FROM customers WHERE valid_from <= load_date) AS customer_versions,
        (SELECT count(*) FROM addresses WHERE valid_from <= load_date) AS address_versions
    FROM attempts"""

DIMENSION_LOAD_CHANGES = f"""
    SELECT if(valid_from = newest, 'INSERT', 'UPDATE') AS action, * EXCLUDE (newest)
    FROM (SELECT *, (SELECT max(extract_date) FROM crm_customers) AS newest FROM ({DIM_CUSTOMER}))
    WHERE newest IN (valid_from, valid_until + 1)"""

BACKFILL_FACT_ACCOUNT_BALANCE = f"""
    WITH accounts AS (
        SELECT *, type_category IS NOT DISTINCT FROM 'LOAN'
            OR (account_type_id IS NULL AND EXISTS (FROM account_types WHERE type_category = 'LOAN')) AS may_be_loan
        FROM {ACTIVE_ACCOUNTS} LEFT JOIN account_types USING (account_type_id))
    SELECT {date_id("extract_date")} AS date_id, account_id, currency_id, customer_id, branch_id, current_balance,
        if(type_category IN ('DEPOSIT', 'LOAN'), coalesce(interest_accrued, interest_past_due, 0), 0)
            AS interest_accrued,
        if(closing_date IS NULL, if(current_balance < 0 AND NOT may_be_loan, 'OVERDRAWN', 'ACTIVE'), 'CLOSED') AS status
    FROM accounts
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (customer_id) FROM loans) USING (account_id, extract_date)
    LEFT JOIN (SELECT DISTINCT * FROM deposits) USING (account_id, extract_date)"""

BACKFILL_FACT_LOANS = f"""
    SELECT loan_id, {date_id("extract_date")} AS date_id, {date_id("opening_date")} AS initial_date_id,
        {date_id("next_payment_date")} AS next_payment_date_id, loan_officer_id, account_id, branch_id, currency_id,
        customer_id, interest_type_id AS interest_id, loan_amount AS initial_loan_amount, principal_paid,
        interest_paid, principal_past_due, interest_past_due
    FROM {LOANS_WITH_ACCOUNTS}"""


def payment_fact_sql(bank_extract_date: str) -> str:
    """Build the payment fact query, looking up countries in the partner bank extract for ``bank_extract_date``.

    ``bank_extract_date`` is a SQL expression and may reference payment columns.
    """
    return f"""
    SELECT payment_id, {date_id("transaction_date")} AS date_id, customer_id, account_id, branch_id, channel_id,
        country_id, payment_type_id AS pmnt_type_id, counterparty_bank_id AS counterprty_bnk_id,
        counterparty_name AS counterprty_name, counterparty_account AS counterprty_accnt, amount, commission
    FROM (SELECT *, {bank_extract_date} AS bank_day FROM {BOOKED_PAYMENTS})
    LEFT JOIN (SELECT DISTINCT * FROM partner_banks) ON bank_id = counterparty_bank_id AND extract_date = bank_day"""


BACKFILL_FACT_PAYMENTS = payment_fact_sql(
    "(SELECT max(extract_date) FROM partner_banks)"
)
LOAD_FACT_PAYMENTS = payment_fact_sql("DATE '2025-01-15'") + " WHERE date_id = 20250115"
LOAD_FACT_ACCOUNT_BALANCE = f"{BACKFILL_FACT_ACCOUNT_BALANCE} WHERE date_id = 20250115"
LOAD_FACT_LOANS = (
    f"SELECT * EXCLUDE (loan_id) FROM ({BACKFILL_FACT_LOANS}) WHERE date_id = 20250115"
)

NIGHTLY_WAREHOUSE_LOAD = f"""
    SELECT 'ETL LOAD' AS process_name, status, 0::BIGINT AS records_processed, status AS error_message,
        verb || ' load for 2025-01-15' AS details
    FROM (VALUES ('START', 'Started'), ('END', 'Ended')) markers (status, verb)
    UNION ALL SELECT 'fact_account_balance_daily_load', 'SUCCESS', count(*), NULL,
        'Loaded account balances for 2025-01-15 | Accounts: ' || count(*) FROM ({LOAD_FACT_ACCOUNT_BALANCE})
    UNION ALL SELECT 'fact_loans_daily_load', 'SUCCESS', count(*), NULL,
        'Loaded loan facts for 2025-01-14' FROM ({LOAD_FACT_LOANS})
    UNION ALL SELECT 'fact_payments_daily_load', 'SUCCESS', count(*), NULL, NULL FROM ({LOAD_FACT_PAYMENTS})"""

LOAD_FAILURE_AUDIT = f"""
    FROM (VALUES
        (1, 'FAILED', 0::BIGINT, 'Failed loading account balances for 2019-01-01',
            'No account balance data found for date'),
        (2, 'SUCCESS', 0, 'Loaded loan facts for 2018-12-31', NULL),
        (3, 'SUCCESS', (SELECT count(*) FROM {BOOKED_PAYMENTS} WHERE transaction_date = '2019-01-01'), NULL, NULL),
        (4, 'FAILED', (SELECT count(*) FROM ({LOAD_FACT_ACCOUNT_BALANCE})),
            'Failed loading account balances for 2025-01-15', 'Account balance load failed'),
        (5, 'FAILED', (SELECT count(*) FROM ({LOAD_FACT_LOANS})),
            'Failed loading loan facts for 2025-01-14', 'Loan fact load failed'),
        (6, 'FAILED', 0, NULL, 'Payment fact load failed')
    ) attempts (attempt, status, records_processed, details, raised)"""

DIMENSION_LOAD_RESTART = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, valid_from, count(*) AS version_count,
        count(*) FILTER (valid_until = {OPEN_END_DATE}) AS open_count
    FROM ({history_sql}) GROUP BY valid_from"""
    for name, history_sql in (
        ("dim_address", DIM_ADDRESS),
        ("dim_customer", DIM_CUSTOMER),
        ("dim_account", DIM_ACCOUNT),
    )
)

RESUME_MISSED_SNAPSHOTS = f"""
    WITH snapshots AS (
        SELECT 'fact_account_balance_daily_load' AS process_name, date_id, current_balance AS amount,
            'Loaded account balances for ' || strptime(date_id::TEXT, '%Y%m%d')::DATE || '%' AS proof
        FROM ({BACKFILL_FACT_ACCOUNT_BALANCE})
        UNION ALL
        SELECT 'fact_loans_daily_load', date_id, initial_loan_amount,
            'Loaded loan facts for ' || (strptime(date_id::TEXT, '%Y%m%d')::DATE - 1)
        FROM ({BACKFILL_FACT_LOANS}))
    SELECT process_name, date_id, count(*) AS row_count, {total("amount")} AS total_amount
    FROM snapshots s
    WHERE NOT EXISTS (
        FROM etl_log l WHERE l.process_name = s.process_name AND status = 'SUCCESS' AND details LIKE proof)
    GROUP BY ALL"""

_PAYMENTS_AS_LOADED = payment_fact_sql(
    "(SELECT max(extract_date) FROM partner_banks WHERE extract_date <= transaction_date)"
)

STORED_ROWS = f"""
    SELECT 'fact_payments' AS table_name, date_id, country_id, NULL::BIGINT AS currency_id, amount,
        NULL::DATE AS valid_until FROM ({_PAYMENTS_AS_LOADED})
    UNION ALL SELECT 'fact_loans', date_id, NULL, currency_id, initial_loan_amount, NULL FROM ({BACKFILL_FACT_LOANS})
    UNION ALL SELECT 'fact_account_balance', date_id, NULL, currency_id, current_balance, NULL
    FROM ({BACKFILL_FACT_ACCOUNT_BALANCE})""" + "".join(
    f" UNION ALL SELECT '{name}', {date_id('valid_from')}, NULL, NULL, NULL, valid_until FROM ({history_sql})"
    for name, (_, history_sql) in HISTORIES.items()
)

WAREHOUSE_CATCH_UP = f"""
    SELECT table_name, date_id, country_id, currency_id, count(*) AS row_count, {total("amount")} AS amount
    FROM ({STORED_ROWS}) GROUP BY ALL"""

_FACT_COLUMN_OF = {
    "dim_customer": "customer_id",
    "dim_account": "account_id",
    "dim_branch": "branch_id",
    "dim_currency": "currency_id",
    "dim_country": "country_id",
    "dim_pmnt_channel": "channel_id",
    "dim_pmnt_type": "pmnt_type_id",
    "dim_bank": "counterprty_bnk_id",
    "dim_employees": "loan_officer_id",
    "dim_interest_type": "interest_id",
}

INFERRED_DIMENSION_MEMBERS = f"""
    WITH all_facts AS MATERIALIZED (
        SELECT *, strptime(date_id::TEXT, '%Y%m%d')::DATE AS day FROM (
            FROM ({BACKFILL_FACT_PAYMENTS}) UNION ALL BY NAME FROM ({BACKFILL_FACT_LOANS})
            UNION ALL BY NAME FROM ({BACKFILL_FACT_ACCOUNT_BALANCE})))""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, {column} AS member_id, min(day) AS valid_from,
        coalesce(min(known) - 1, {OPEN_END_DATE}) AS valid_until, count(*) AS fact_rows
    FROM all_facts
    LEFT JOIN (SELECT {HISTORIES[name][0]} AS id, min(valid_from) AS known FROM ({HISTORIES[name][1]}) GROUP BY 1)
        ON id = {column}
    WHERE {column} IS NOT NULL AND (known IS NULL OR known > day) GROUP BY {column}"""
    for name, column in _FACT_COLUMN_OF.items()
)

ERASE_DEPARTED_CUSTOMERS = f"""
    WITH details AS (
        SELECT 'dim_customer' AS table_name, customer_id, list_count([name, surname, cnp_cui]) AS held
        FROM ({DIM_CUSTOMER})
        UNION ALL SELECT 'dim_address', source_id, list_count([street, street_nr, apt::TEXT])
        FROM ({DIM_ADDRESS}) WHERE source_type = 'CUST'
        UNION ALL SELECT 'fact_payments', customer_id, list_count([counterprty_name, counterprty_accnt])
        FROM ({BACKFILL_FACT_PAYMENTS})),
    gone AS (
        SELECT customer_id FROM crm_customers
        EXCEPT SELECT customer_id FROM crm_customers WHERE extract_date = (SELECT max(extract_date) FROM crm_customers))
    SELECT table_name, customer_id, count(is_gone) > 0 AS departed, count(*) AS row_count,
        sum(held)::BIGINT AS values_before, if(departed, 0, values_before) AS values_after
    FROM details LEFT JOIN (SELECT *, true AS is_gone FROM gone) USING (customer_id) GROUP BY table_name, customer_id"""

PAYMENT_QUARANTINE = f"""
    SELECT DISTINCT payment_id, transaction_date, p.account_id, p.customer_id, amount,
        CASE WHEN coalesce(year(transaction_date), 0) NOT BETWEEN 2020 AND 2030 THEN 'BAD_DATE'
            WHEN amount IS NULL THEN 'NO_AMOUNT'
            WHEN a.account_id IS NULL THEN 'UNKNOWN_ACCOUNT'
            WHEN opening_date IS NULL OR opening_date > transaction_date OR closing_date < transaction_date
                THEN 'ACCOUNT_NOT_OPEN'
            WHEN NOT EXISTS (FROM crm_customers c WHERE c.customer_id = p.customer_id) THEN 'UNKNOWN_CUSTOMER'
        END AS reason
    FROM payments p LEFT JOIN {latest("bank_accounts", "account_id")} a ON a.account_id = p.account_id
    WHERE status = 'COMPLETED' AND reason IS NOT NULL"""

LOAN_LIFECYCLE_UPSERT = """
    SELECT loan_id, last(account_id ORDER BY extract_date) AS account_id,
        min(extract_date) AS first_seen, max(extract_date) AS last_seen,
        min(extract_date) FILTER (principal_past_due > 0) AS first_past_due,
        min(extract_date) FILTER (principal_paid >= loan_amount) AS first_repaid,
        max(principal_past_due) AS worst_past_due, last(principal_paid ORDER BY extract_date) AS principal_paid
    FROM loans GROUP BY loan_id"""

DIM_COUNTERPARTY = f"""
    WITH named AS (
        SELECT translate(counterparty_account, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS account_number, counterparty_name AS name, transaction_date,
            count(name) OVER (PARTITION BY account_number, name) AS uses
        FROM {BOOKED_PAYMENTS} WHERE account_number != '')
    SELECT row_number() OVER (ORDER BY account_number) AS counterparty_id, account_number,
        first(name ORDER BY uses DESC, name) AS counterparty_name, count(DISTINCT name) AS name_count,
        count(*) AS payment_count, min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM named GROUP BY account_number"""
