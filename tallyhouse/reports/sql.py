"""DuckDB queries over the source tables that define the expected results of the exact reports."""

from __future__ import annotations

from tallyhouse.jobs.sql import BACKFILL_FACT_ACCOUNT_BALANCE, DIM_ADDRESS, DIM_CUSTOMER
from tallyhouse.plans.sql import (
    ACTIVE_ACCOUNTS,
    BOOKED_PAYMENTS,
    LOANS_WITH_ACCOUNTS,
    RISK_ID,
    date_id,
    date_spine_sql,
    extract_pairs_sql,
    latest,
    month_id,
    total,
)

_WITH_STATES = f"""{BOOKED_PAYMENTS} p
    ASOF LEFT JOIN (SELECT DISTINCT *, {RISK_ID} AS risk_category_id FROM crm_customers) c
        ON c.customer_id = p.customer_id AND p.transaction_date >= c.extract_date
    ASOF LEFT JOIN (SELECT DISTINCT * FROM bank_accounts) a
        ON a.account_id = p.account_id AND p.transaction_date >= a.extract_date
    ASOF LEFT JOIN (SELECT DISTINCT * FROM partner_banks) b
        ON b.bank_id = p.counterparty_bank_id AND p.transaction_date >= b.extract_date"""

PAYMENTS_POINT_IN_TIME = f"""
    SELECT payment_id, {date_id("transaction_date")} AS date_id, amount, risk_category_id, city AS customer_city,
        currency_id, bank_name, b.country_id AS bank_country_id
    FROM {_WITH_STATES}"""

PAYMENT_CORRIDORS = f"""
    SELECT {month_id("transaction_date")} AS month_id, c.country_id AS from_country_id, b.country_id AS to_country_id,
        code_name AS to_country_name, c.country_id != b.country_id AS cross_border, count(*) AS payment_count,
        {total("amount")} AS amount
    FROM {_WITH_STATES}
    LEFT JOIN {latest("reference_codes", "code_id", "code_list = 'COUNTRY'")} ON code_id = b.country_id
    GROUP BY ALL"""

PAYMENT_CUBE = f"""
    SELECT grouping(month_id, channel_id, payment_type_id)::INTEGER AS total_level, month_id, channel_id,
        payment_type_id AS pmnt_type_id, count(*) AS payment_count, count(DISTINCT customer_id) AS customer_count,
        {total("amount")} AS amount, {total("commission")} AS commission
    FROM (SELECT *, {month_id("transaction_date")} AS month_id FROM {BOOKED_PAYMENTS})
    GROUP BY CUBE (month_id, channel_id, payment_type_id) HAVING count(*) > 0"""

BRANCH_DAILY_PAYMENTS = f"""
    WITH kept AS (FROM {BOOKED_PAYMENTS} WHERE branch_id IS NOT NULL AND year(transaction_date) BETWEEN 2020 AND 2030),
    grid AS (
        SELECT branch_id, unnest((SELECT list(day) FROM {date_spine_sql("kept", "transaction_date")})) AS day
        FROM (SELECT DISTINCT branch_id FROM kept))
    SELECT branch_id, {date_id("day")} AS date_id, count(*) FILTER (transaction_date = day) AS payment_count,
        {total("amount", "transaction_date = day")} AS amount,
        {total("amount", "transaction_date BETWEEN day - 6 AND day")} AS amount_7_days,
        {total("amount", "transaction_date BETWEEN date_trunc('month', day) AND day")} AS amount_month_to_date
    FROM grid JOIN kept USING (branch_id) GROUP BY branch_id, day"""

ACCOUNT_RUNNING_TOTALS = f"""
    SELECT payment_id, account_id, row_number() OVER lines AS line_nr,
        (sum(coalesce(amount, 0)) OVER lines)::DECIMAL(28, 2) AS running_amount,
        (sum(coalesce(commission, 0)) OVER lines)::DECIMAL(28, 2) AS running_commission,
        (transaction_date - lag(transaction_date) OVER lines)::INTEGER AS days_since_previous
    FROM {BOOKED_PAYMENTS} WHERE account_id IS NOT NULL
    WINDOW lines AS (PARTITION BY account_id ORDER BY transaction_date, posted_at, payment_id)"""

TOP_CUSTOMERS_BY_COMMISSION = f"""
    WITH paid AS (
        SELECT branch_id, {month_id("transaction_date")} AS month_id, customer_id, count(*) AS payment_count,
            {total("commission")} AS commission
        FROM {BOOKED_PAYMENTS} WHERE branch_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
    SELECT branch_id, month_id, (row_number() OVER (peers ORDER BY commission DESC, customer_id))::INTEGER AS rank_nr,
        customer_id, payment_count, commission, commission / nullif(sum(commission) OVER peers, 0) AS commission_share
    FROM paid WINDOW peers AS (PARTITION BY branch_id, month_id) QUALIFY rank_nr <= 10"""

DORMANT_ACCOUNTS = """
    FROM (
        SELECT DISTINCT account_id, customer_id, currency_id, current_balance, (
            SELECT max(transaction_date) FROM payments p
            WHERE p.account_id = a.account_id AND status = 'COMPLETED' AND transaction_date <= '2025-04-01'
        ) AS last_payment_date
        FROM bank_accounts a WHERE extract_date = '2025-04-01' AND closing_date IS NULL AND opening_date < '2025-01-31')
    WHERE last_payment_date IS NULL OR last_payment_date < '2025-01-31'"""

BRANCH_BALANCE_ROLLUP = f"""
    SELECT {date_id("extract_date")} AS date_id, currency_id, is_total, if(is_total, NULL, branch_id) AS branch_id,
        count(*) AS account_count, count(DISTINCT customer_id) AS customer_count,
        {total("current_balance", "current_balance > 0")} AS credit_balance,
        {total("current_balance", "current_balance < 0")} AS debit_balance
    FROM (SELECT *, unnest([false, true]) AS is_total FROM {ACTIVE_ACCOUNTS}) GROUP BY 1, 2, 3, 4"""

AVERAGE_DAILY_BALANCE = f"""
    WITH days AS (
        SELECT day, (SELECT max(extract_date) FROM bank_accounts WHERE extract_date <= day) AS extract_date
        FROM {date_spine_sql("bank_accounts", "extract_date")})
    SELECT account_id, {month_id("day")} AS month_id, count(*)::INTEGER AS day_count,
        {total("current_balance")} AS balance_day_sum, sum(current_balance) / count(*) AS average_balance
    FROM days JOIN (SELECT DISTINCT * FROM bank_accounts) USING (extract_date)
    WHERE current_balance IS NOT NULL AND day BETWEEN opening_date AND coalesce(closing_date, day) GROUP BY 1, 2"""

OVERDRAFT_SPELLS = f"""
    WITH overdrawn AS (
        SELECT DISTINCT account_id, strptime(date_id::TEXT, '%Y%m%d')::DATE AS day, current_balance
        FROM ({BACKFILL_FACT_ACCOUNT_BALANCE}) WHERE status = 'OVERDRAWN'),
    starts AS (
        SELECT account_id, day FROM overdrawn
        EXCEPT SELECT account_id, to_date FROM overdrawn JOIN {extract_pairs_sql("bank_accounts")} ON from_date = day)
    SELECT o.account_id, s.day AS first_date, max(o.day) AS last_date, count(*)::INTEGER AS snapshot_count,
        min(current_balance) AS lowest_balance, max(o.day) = (SELECT max(extract_date) FROM bank_accounts) AS ongoing
    FROM overdrawn o ASOF JOIN starts s ON s.account_id = o.account_id AND o.day >= s.day GROUP BY 1, 2"""

CUSTOMER_ADDRESS_TIMELINE = f"""
    SELECT customer_id, greatest(c.valid_from, a.valid_from) AS valid_from,
        least(c.valid_until, a.valid_until) AS valid_until, surname, risk_category_id, city, street, apt
    FROM ({DIM_CUSTOMER}) c JOIN ({DIM_ADDRESS}) a
        ON source_type = 'CUST' AND source_id = address_id
        AND c.valid_from <= a.valid_until AND a.valid_from <= c.valid_until"""

_KNOWN = "extract_date <= '2025-01-20'"
CUSTOMERS_AS_OF = f"""
    SELECT customer_id, c.first_name AS name, c.last_name AS surname, c.city, code_name AS country_name,
        e.last_name AS manager_surname, department_name AS manager_department
    FROM {latest("crm_customers", "customer_id", _KNOWN)} c
    LEFT JOIN {latest("reference_codes", "code_id", _KNOWN + " AND code_list = 'COUNTRY'")} ON code_id = c.country_id
    LEFT JOIN {latest("employees", "employee_id", _KNOWN)} e ON employee_id = relationship_manager_id
    LEFT JOIN {latest("bank_departments", "department_id", _KNOWN)} USING (department_id)"""

CUSTOMER_OVERVIEW = f"""
    SELECT customer_id, held.*, borrowed.*, paid.*
    FROM (SELECT DISTINCT customer_id, extract_date AS day FROM crm_customers WHERE extract_date = '2025-04-01') c,
    LATERAL (
        SELECT count(*) AS account_count, {total("current_balance")} AS total_balance
        FROM {ACTIVE_ACCOUNTS} a WHERE a.customer_id = c.customer_id AND extract_date = day) held,
    LATERAL (
        SELECT count(*) AS loan_count, {total("principal_past_due")} AS principal_past_due
        FROM {LOANS_WITH_ACCOUNTS} l WHERE l.customer_id = c.customer_id AND extract_date = day) borrowed,
    LATERAL (
        SELECT count(*) AS payment_count, {total("amount")} AS payment_amount,
            max(transaction_date) AS last_payment_date
        FROM {BOOKED_PAYMENTS} p WHERE p.customer_id = c.customer_id AND transaction_date <= day) paid"""


def _transitions_sql(table: str, state_expr: str, join_type: str) -> str:
    return f"""(
        WITH states AS (SELECT DISTINCT #1 AS key, extract_date, {state_expr} AS state FROM {table})
        SELECT from_date, to_date, earlier.state AS from_state, later.state AS to_state, count(*) AS keys,
            count(*) / sum(count(*)) OVER (PARTITION BY from_date, earlier.state) AS share
        FROM {extract_pairs_sql(table)} JOIN states earlier ON earlier.extract_date = from_date
        {join_type} states later ON later.key = earlier.key AND later.extract_date = to_date GROUP BY 1, 2, 3, 4)"""


RISK_MIGRATION = f"""
    FROM {_transitions_sql("crm_customers", RISK_ID, "JOIN")}
        AS moves (from_date, to_date, from_risk_id, to_risk_id, customer_count, migration_share)"""

_BAND = """CASE WHEN principal_past_due > 0 THEN coalesce(
    ['UP_TO_30', 'UP_TO_60', 'UP_TO_90', 'OVER_90'][1 + (extract_date - next_payment_date > 30)::INTEGER
        + (extract_date - next_payment_date > 60)::INTEGER + (extract_date - next_payment_date > 90)::INTEGER],
    'UNDATED') ELSE 'CURRENT' END"""
LOAN_ROLL_RATES = f"""
    SELECT from_date, to_date, from_state AS from_band, coalesce(to_state, 'GONE') AS to_band, keys AS loan_count,
        share AS roll_rate
    FROM {_transitions_sql("loans", _BAND, "LEFT JOIN")}"""

LOAN_ARREARS_BY_OFFICER = f"""
    SELECT {date_id("extract_date")} AS date_id, loan_officer_id, currency_id, count(*) AS loan_count,
        count(*) FILTER (behind) AS arrears_count, {total("unpaid")} AS outstanding,
        {total("unpaid", "behind")} AS at_risk,
        ({total("principal_past_due")} + {total("interest_past_due")})::DECIMAL(28, 2) AS past_due,
        at_risk / nullif(outstanding, 0) AS at_risk_share
    FROM (
        SELECT *, coalesce(loan_amount, 0)::DECIMAL(28, 2) - coalesce(principal_paid, 0) AS unpaid,
            greatest(principal_past_due, interest_past_due) > 0 AS behind
        FROM {LOANS_WITH_ACCOUNTS})
    GROUP BY 1, 2, 3"""

LOAN_VINTAGES = f"""
    SELECT {date_id("extract_date")} AS date_id, year(opening_date)::INTEGER AS vintage_year,
        quarter(opening_date)::INTEGER AS vintage_quarter, currency_id, count(*) AS loan_count,
        count(*) FILTER (principal_past_due > 0) AS arrears_count, {total("loan_amount")} AS initial_amount,
        {total("principal_paid")} AS principal_paid, {total("principal_past_due")} AS principal_past_due,
        {total("principal_paid")} / nullif(initial_amount, 0) AS repaid_share
    FROM {LOANS_WITH_ACCOUNTS} WHERE opening_date <= extract_date GROUP BY 1, 2, 3, 4"""

LOAN_REPAYMENT_FLOWS = f"""
    SELECT {date_id("later.extract_date")} AS date_id, later.branch_id, later.currency_id, count(*) AS loan_count,
        count(*) FILTER (later.principal_paid > earlier.principal_paid) AS paying_count,
        {total("later.principal_paid::DECIMAL(28, 2) - earlier.principal_paid")} AS principal_collected,
        {total("later.interest_paid::DECIMAL(28, 2) - earlier.interest_paid")} AS interest_collected
    FROM {LOANS_WITH_ACCOUNTS} later ASOF JOIN {LOANS_WITH_ACCOUNTS} earlier
        ON later.loan_id = earlier.loan_id AND later.extract_date > earlier.extract_date
    GROUP BY 1, 2, 3"""
