"""Helpers for building the DuckDB reference queries that tests compare Spark results against.

Each package keeps its reference queries in its own ``sql`` module. They use the simplest approach,
such as replaying a history one day at a time, and share no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Mapping

from tallyhouse.functions import codes


def decode_sql(code: str, mapping: Mapping[str, object], default: object) -> str:
    """Return SQL that looks up ``code`` in ``mapping``, falling back to ``default``."""
    return f"coalesce(MAP {dict(mapping)!r}[{code}], {default!r})"


OPEN_END_DATE = "DATE '9999-12-31'"
IS_ACTIVE = "(opening_date <= extract_date AND (closing_date IS NULL OR closing_date >= extract_date))"
ADDRESS = "country_id, region, city, street, street_nr, coalesce(apt, 0) AS apt"
ADDRESS_NAMES = "country_id, region, city, street, street_nr, apt"
TYPE_ID = decode_sql("customer_type", codes.CUSTOMER_TYPE_IDS, codes.UNKNOWN_CODE_ID)
RISK_ID = decode_sql("risk_category", codes.RISK_CATEGORY_IDS, codes.UNKNOWN_CODE_ID)
KYC_DATE = """CASE WHEN regexp_full_match(kyc_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND kyc_date >= '0001'
    THEN try_cast(kyc_date AS DATE) END"""

BOOKED_PAYMENTS = "(SELECT DISTINCT * FROM payments WHERE status = 'COMPLETED' AND transaction_date IS NOT NULL)"
ACTIVE_ACCOUNTS = f"(SELECT DISTINCT * FROM bank_accounts WHERE {IS_ACTIVE})"
LOANS_WITH_ACCOUNTS = """(
    SELECT DISTINCT l.*, a.branch_id, a.currency_id, a.interest_type_id, a.opening_date
    FROM loans l JOIN bank_accounts a USING (account_id, extract_date))"""
ALL_ADDRESSES = f"""(
    SELECT customer_id AS source_id, 'CUST' AS source_type, {ADDRESS}, extract_date FROM crm_customers
    UNION SELECT branch_id, 'BRANCH', {ADDRESS}, extract_date FROM branches
    UNION SELECT employee_id, 'EMP', {ADDRESS}, extract_date FROM employees)"""


def date_id(day: str) -> str:
    """Return SQL that converts ``day`` to a yyyyMMdd integer key."""
    return f"CAST(strftime({day}, '%Y%m%d') AS INTEGER)"


def month_id(day: str) -> str:
    """Return SQL that converts ``day`` to a yyyyMM integer key."""
    return f"CAST(strftime({day}, '%Y%m') AS INTEGER)"


def total(amount: str, where: str = "true") -> str:
    """Return SQL that sums a monetary amount, defaulting to 0 when no rows match."""
    return f"CAST(coalesce(sum({amount}) FILTER ({where}), 0) AS DECIMAL(28, 2))"


def latest(table: str, key: str, where: str = "true") -> str:
    """Return a subquery that selects the latest record per key by ``extract_date``."""
    return f"(SELECT DISTINCT ON ({key}) * FROM {table} WHERE {where} ORDER BY {key}, extract_date DESC)"


def extract_pairs_sql(table: str) -> str:
    """Return a subquery that lists each pair of consecutive extract dates in ``table``."""
    return f"""(
        SELECT extract_date AS from_date, lead(extract_date) OVER (ORDER BY extract_date) AS to_date
        FROM (SELECT DISTINCT extract_date FROM {table}) QUALIFY to_date IS NOT NULL)"""


def date_spine_sql(table: str, day: str) -> str:
    """Return a subquery that generates every date from the minimum to the maximum ``day`` in ``table``."""
    return f"(SELECT unnest(generate_series(min({day}), max({day}), INTERVAL 1 DAY))::DATE AS day FROM {table})"


def key_match_condition(key: str) -> str:
    """Return the join condition for history row ``h`` and staged row ``s`` on the comma-separated key columns."""
    return " AND ".join(f"h.{column} = s.{column}" for column in key.split(", "))


def change_condition(tracked_columns: str) -> str:
    """Return a null-safe predicate that is true if ``h`` and ``s`` differ in any of the comma-separated columns."""
    return (
        "("
        + " OR ".join(
            f"h.{column} IS DISTINCT FROM s.{column}"
            for column in tracked_columns.split(", ")
        )
        + ")"
    )


def daily_replay_sql(
    staged_sql: str, new_valid_until: str, insert_condition: str
) -> str:
    """Return SQL that builds a history by loading ``staged_sql`` one ``valid_from`` date at a time.

    On load date ``d``, each version ``h`` first has its end date set to ``new_valid_until``, unless that
    is null. Each staged row ``s`` for that date is then inserted if it meets ``insert_condition``. The
    history is available as the ``stored`` CTE before the update and as ``ended`` after it.
    """
    return f"""
    WITH RECURSIVE staged AS MATERIALIZED (SELECT DISTINCT * FROM ({staged_sql})),
    loads AS MATERIALIZED (
        SELECT d, row_number() OVER (ORDER BY d) AS nr, lag(d) OVER (ORDER BY d) AS day_before
        FROM (SELECT DISTINCT valid_from AS d FROM staged)),
    history AS (
        SELECT nr, staged.* FROM staged JOIN loads ON valid_from = d WHERE nr = 1
        UNION ALL (
            WITH stored AS (
                SELECT history.* REPLACE (loads.nr AS nr), d FROM history JOIN loads ON loads.nr = history.nr + 1),
            ended AS (SELECT h.* EXCLUDE (d) REPLACE (coalesce({new_valid_until}, h.valid_until) AS valid_until) FROM stored h)
            SELECT * FROM ended
            UNION ALL
            SELECT nr, s.* FROM staged s JOIN loads ON s.valid_from = d
            WHERE nr IN (SELECT nr FROM stored) AND {insert_condition}))
    SELECT * EXCLUDE (nr) FROM history WHERE nr = (SELECT max(nr) FROM loads)"""


def history(
    source: str, columns: str, key: str, tracked_columns: str, valid_until: str = "NULL"
) -> str:
    """Return SCD Type 2 SQL that expires changed open versions, then inserts rows for keys with no open version."""
    return daily_replay_sql(
        f"SELECT {columns}, extract_date AS valid_from, coalesce({valid_until}, {OPEN_END_DATE}) AS valid_until FROM {source}",
        f"""CASE WHEN h.valid_until = {OPEN_END_DATE} AND EXISTS (
            FROM staged s WHERE s.valid_from = h.d AND {key_match_condition(key)} AND {change_condition(tracked_columns)}) THEN h.d - 1 END""",
        f"NOT EXISTS (FROM ended h WHERE {key_match_condition(key)} AND h.valid_until = {OPEN_END_DATE})",
    )


def stable_history_sql(
    source: str, columns: str, key: str, tracked_columns: str, valid_until: str
) -> str:
    """Return SCD Type 2 SQL that compares each row with its key's latest version, whether open or closed."""
    is_latest = (
        f"h.valid_from = (SELECT max(valid_from) FROM stored o WHERE o.{key} = h.{key})"
    )
    return daily_replay_sql(
        f"SELECT {columns}, extract_date AS valid_from, coalesce({valid_until}, {OPEN_END_DATE}) AS valid_until FROM {source}",
        f"""CASE WHEN h.valid_until >= h.d AND {is_latest} THEN (
            SELECT CASE WHEN {change_condition(tracked_columns)} THEN h.d - 1 ELSE s.valid_until END
            FROM staged s WHERE s.valid_from = h.d AND {key_match_condition(key)}) END""",
        f"""NOT EXISTS (
            FROM stored h WHERE {key_match_condition(key)} AND {is_latest} AND NOT {change_condition(tracked_columns)}
            AND (h.valid_until >= h.d OR s.valid_until <= h.d))""",
    )
