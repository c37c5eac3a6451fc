"""DuckDB reference queries that compute the expected audit results from the source tables."""

from __future__ import annotations

from tallyhouse.jobs import sql as jobs
from tallyhouse.plans.sql import (
    ADDRESS_NAMES,
    ACTIVE_ACCOUNTS,
    ALL_ADDRESSES,
    BOOKED_PAYMENTS,
    OPEN_END_DATE,
    RISK_ID,
    TYPE_ID,
    date_id,
    date_spine_sql,
    change_condition,
    latest,
    total,
)
from tallyhouse.sources.schemas import SOURCE_SCHEMAS, TEXT


def _key_check_sql(table: str, key: str) -> str:
    return f"""(
    WITH keys AS (
        SELECT {key} AS key, extract_date, count(*) AS copies, dense_rank() OVER (ORDER BY extract_date) AS nr
        FROM {table} GROUP BY 1, 2),
    dropped AS (SELECT nr + 1 AS nr, key FROM keys EXCEPT SELECT nr, key FROM keys)
    SELECT '{table}' AS source_table, k.extract_date, sum(k.copies)::BIGINT AS row_count, count(*) AS key_count,
        count(*) FILTER (k.copies > 1) AS repeated_keys, count(*) FILTER (earlier.key IS NULL) AS new_keys,
        (SELECT count(*) FROM dropped WHERE dropped.nr = k.nr) AS dropped_keys
    FROM keys k LEFT JOIN keys earlier ON earlier.key = k.key AND earlier.nr = k.nr - 1
    GROUP BY k.extract_date, k.nr)"""


EXTRACT_KEY_CHECK = " UNION ALL ".join(
    _key_check_sql(table, SOURCE_SCHEMAS[table].names[0])
    for table in ("crm_customers", "bank_accounts", "loans", "deposits")
)


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    empty_count = padded_count = max_length = "NULL"
    if is_text:
        empty_count = f"count(*) FILTER ({column} = '')"
        padded_count = f"count(*) FILTER ({column} != trim({column}, ' '))"
        max_length = f"max(length({column}))"
    return f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        {empty_count}::BIGINT AS empty_count, {padded_count}::BIGINT AS padded_count, {max_length}::INTEGER AS max_length
    FROM {table}"""


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, field.name, field.dataType == TEXT)
    for table in ("payments", "crm_customers", "bank_accounts")
    for field in SOURCE_SCHEMAS[table]
)

ORPHAN_KEY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{child}.{column}' AS foreign_key, count(*) AS row_count, count(*) - count({column}) AS null_rows,
        count({column}) FILTER (orphan) AS orphan_rows, count(DISTINCT {column}) FILTER (orphan) AS orphan_values
    FROM (SELECT DISTINCT *, {column} NOT IN (SELECT #1 FROM {parent}) AS orphan FROM {child})"""
    for child, column, parent in (
        ("payments", "account_id", "bank_accounts"),
        ("loans", "account_id", "bank_accounts"),
        ("deposits", "account_id", "bank_accounts"),
        ("payments", "customer_id", "crm_customers"),
        ("loans", "customer_id", "crm_customers"),
        ("bank_accounts", "customer_id", "crm_customers"),
        ("payments", "branch_id", "branches"),
        ("bank_accounts", "branch_id", "branches"),
        ("payments", "counterparty_bank_id", "partner_banks"),
        ("loans", "loan_officer_id", "employees"),
    )
)

_CHANGED_NAMES = ", ".join(
    f"if({change_condition(column)}, '{column}', NULL)"
    for column in ADDRESS_NAMES.split(", ")
)
SCD2_DETECT_CHANGES = f"""
    SELECT source_id, source_type,
        CASE WHEN h.extract_date IS NULL THEN 'NEW' WHEN {change_condition(ADDRESS_NAMES)} THEN 'CHANGED' ELSE 'UNCHANGED' END
            AS change_kind,
        CASE change_kind WHEN 'CHANGED' THEN concat_ws(',', {_CHANGED_NAMES}) END AS changed_columns
    FROM {ALL_ADDRESSES} s
    LEFT JOIN {latest(ALL_ADDRESSES, "source_id, source_type", "extract_date < '2025-02-01'")} h
        USING (source_id, source_type)
    WHERE s.extract_date = '2025-02-01'"""

SCD2_INTERVAL_AUDIT = f"""
    WITH versions AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY valid_from) AS nr FROM ({jobs.DIM_ACCOUNT})),
    judged AS (
        SELECT account_id, valid_until, valid_until < valid_from AS inverted,
            EXISTS (FROM versions h WHERE h.account_id = s.account_id AND h.nr < s.nr
                AND greatest(h.valid_from, s.valid_from) <= least(h.valid_until, s.valid_until)) AS overlapping,
            EXISTS (FROM versions h WHERE h.account_id = s.account_id AND h.nr = s.nr - 1
                AND NOT {change_condition(jobs.ACCOUNT_TRACKED)}) AS repeated
        FROM versions s)
    SELECT account_id, count(*) AS version_count, count(*) FILTER (valid_until = {OPEN_END_DATE}) AS open_count,
        count(*) FILTER (inverted) AS inverted_count, count(*) FILTER (overlapping) AS overlapping_count,
        count(*) FILTER (repeated) AS repeated_count
    FROM judged GROUP BY account_id HAVING bool_or(inverted OR overlapping OR repeated)"""

CODE_ID_MISMATCH = f"""
    WITH uses AS (
        SELECT extract_date, customer_id, 'customer_type' AS code_column, customer_type AS code, {TYPE_ID} AS fixed_id
        FROM crm_customers
        UNION SELECT extract_date, customer_id, 'risk_category', risk_category, {RISK_ID} FROM crm_customers),
    ranked AS (
        SELECT extract_date, code_column, code, count(*) AS customer_count,
            row_number() OVER (PARTITION BY extract_date, code_column ORDER BY code NULLS LAST) AS ranked_id,
            fixed_id::BIGINT AS fixed_id
        FROM uses GROUP BY extract_date, code_column, code, fixed_id)
    SELECT c.*, j.code AS joined_code,
        CASE WHEN j.ranked_id IS NULL THEN 'NO_ROW' WHEN j.ranked_id = c.ranked_id THEN 'RIGHT' ELSE 'WRONG' END
            AS outcome
    FROM ranked c
    LEFT JOIN ranked j ON (j.extract_date, j.code_column, j.ranked_id) = (c.extract_date, c.code_column, c.fixed_id)"""

PAYMENT_RECONCILIATION = f"""
    WITH judged AS (
        SELECT *, CASE WHEN row_number() OVER (PARTITION BY payment_id) > 1 THEN 'repeat'
            WHEN status IS DISTINCT FROM 'COMPLETED' THEN 'not completed'
            WHEN transaction_date IS NULL THEN 'undated' ELSE 'loaded' END AS fate
        FROM payments)
    SELECT transaction_date, count(*) AS source_rows, count(*) FILTER (fate = 'repeat') AS repeated_rows,
        count(*) FILTER (fate = 'not completed') AS not_completed,
        count(*) FILTER (fate = 'not completed' AND upper(trim(status, ' ')) = 'COMPLETED') AS near_misses,
        count(*) FILTER (fate = 'undated') AS undated, count(*) FILTER (fate = 'loaded') AS loaded_rows,
        {total("amount", "fate = 'loaded'")} AS loaded_amount,
        {total("amount", "fate IN ('not completed', 'undated')")} AS skipped_amount
    FROM judged GROUP BY transaction_date"""

DOUBLE_BOOKED_PAYMENTS = f"""
    SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id, account_id, amount,
        epoch_us(posted_at) - lag(epoch_us(posted_at)) OVER alike AS gap_microseconds
    FROM {BOOKED_PAYMENTS} WHERE account_id IS NOT NULL AND counterparty_account IS NOT NULL AND amount IS NOT NULL
    WINDOW alike AS (
        PARTITION BY account_id, counterparty_account, amount, transaction_date ORDER BY posted_at, payment_id)
    QUALIFY gap_microseconds <= 600000000"""

BALANCE_FANOUT_AUDIT = f"""
    SELECT {date_id("extract_date")} AS date_id, account_id, count(DISTINCT loan_id) AS loan_count,
        count(DISTINCT deposit_id) AS deposit_count, count(*) AS fact_rows,
        (sum(current_balance) - min(current_balance))::DECIMAL(28, 2) AS overstated_balance
    FROM {ACTIVE_ACCOUNTS}
    LEFT JOIN (SELECT DISTINCT * FROM loans) USING (account_id, extract_date)
    LEFT JOIN (SELECT DISTINCT * FROM deposits) USING (account_id, extract_date)
    GROUP BY ALL HAVING fact_rows > 1"""

RUN_LOG_REPORT = f"""
    WITH messages AS (
        SELECT DISTINCT *, execution_date::DATE AS run_date, status IN ('SUCCESS', 'END') AS finished FROM etl_log),
    nights AS (
        SELECT process_name, unnest((SELECT list(day) FROM {date_spine_sql("messages", "run_date")})) AS run_date
        FROM (SELECT DISTINCT process_name FROM etl_log))
    SELECT process_name, run_date, count(*) FILTER (finished) AS finished_count,
        count(*) FILTER (status = 'FAILED') AS failed_count,
        coalesce(sum(records_processed) FILTER (finished), 0)::BIGINT AS records,
        CASE WHEN count(status) = 0 THEN 'MISSING' WHEN finished_count = 0 THEN 'UNFINISHED'
            WHEN finished_count = 1 THEN 'OK' ELSE 'REPEATED' END AS outcome
    FROM nights LEFT JOIN messages USING (process_name, run_date) GROUP BY process_name, run_date"""


def _churn_sql(name: str, history_sql: str, key: str, tracked_cols: str) -> str:
    columns = tracked_cols.split(", ")
    change_count = " + ".join(
        f"{change_condition(column)}::INTEGER" for column in columns
    )
    per_column_sql = " UNION ALL ".join(
        f"""
        SELECT '{name}' AS dimension, s.valid_from, '{column}' AS column_name, count(*) AS version_count,
            count(*) FILTER ({change_count} = 1) AS sole_cause_count,
            count(*) FILTER (lower(trim(h.{column}::TEXT, ' ')) = lower(trim(s.{column}::TEXT, ' '))) AS cosmetic_count
        FROM versions s JOIN versions h USING ({key})
        WHERE h.valid_from = s.previous_start AND {change_condition(column)} GROUP BY s.valid_from"""
        for column in columns
    )
    return f"""(
    WITH versions AS MATERIALIZED (
        SELECT *, lag(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS previous_start FROM ({history_sql}))
    {per_column_sql})"""


DIMENSION_CHURN = " UNION ALL ".join(
    [
        _churn_sql(
            "dim_address", jobs.DIM_ADDRESS, "source_id, source_type", ADDRESS_NAMES
        ),
        _churn_sql(
            "dim_customer", jobs.DIM_CUSTOMER, "customer_id", jobs.CUSTOMER_TRACKED
        ),
        _churn_sql("dim_account", jobs.DIM_ACCOUNT, "account_id", jobs.ACCOUNT_TRACKED),
    ]
)

CALENDAR_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{fact}' AS fact, '{key}' AS date_column, count(*) AS row_count, count(*) - count({key}) AS null_rows,
        count(*) FILTER ({key} NOT BETWEEN 20200101 AND 20301231) AS off_calendar_rows,
        min({key}) AS first_date_id, max({key}) AS last_date_id
    FROM ({fact_sql}) HAVING count(*) > 0"""
    for fact, fact_sql, date_keys in (
        ("fact_payments", jobs.BACKFILL_FACT_PAYMENTS, ["date_id"]),
        (
            "fact_loans",
            jobs.BACKFILL_FACT_LOANS,
            ["date_id", "initial_date_id", "next_payment_date_id"],
        ),
        ("fact_account_balance", jobs.BACKFILL_FACT_ACCOUNT_BALANCE, ["date_id"]),
    )
    for key in date_keys
)
