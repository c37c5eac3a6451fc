"""Expected results of the network analyses, as DuckDB queries over the source tables."""

from __future__ import annotations

from tallyhouse.plans.sql import latest

_TRANSFERS = """
    SELECT DISTINCT account_id AS src, dst
    FROM payments
    JOIN (SELECT iban, min(account_id) AS dst FROM bank_accounts GROUP BY iban) ON iban = counterparty_account
    WHERE status = 'COMPLETED' AND account_id IN (SELECT account_id FROM bank_accounts)"""


def _connected_components_sql(table: str, node_col: str, edges_sql: str) -> str:
    """Build a connected components query that propagates the minimum label until convergence."""
    return f"""
    WITH RECURSIVE links AS MATERIALIZED (FROM ({edges_sql}) UNION SELECT dst, src FROM ({edges_sql})),
    labels (node, label) USING KEY (node) AS (
        SELECT DISTINCT {node_col}, {node_col} FROM {table}
        UNION ALL
        SELECT dst, min(fresh.label) FROM labels fresh JOIN links ON src = fresh.node
        JOIN recurring.labels known ON known.node = dst WHERE fresh.label < known.label GROUP BY dst)
    SELECT node AS {node_col}, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labels"""


LINKED_ACCOUNT_GROUPS = _connected_components_sql(
    "bank_accounts", "account_id", _TRANSFERS
)

CUSTOMER_IDENTITY_GROUPS = _connected_components_sql(
    "crm_customers",
    "customer_id",
    f"""
    WITH records AS (
        SELECT customer_id, nullif(cnp_cui, '') AS cnp_cui, lower(trim(coalesce(first_name, ''), ' ')) AS first_name,
            nullif(lower(trim(COLUMNS('^(last_name|city|street|street_nr)$'), ' ')), '') AS '\\1'
        FROM {latest("crm_customers", "customer_id")})
    SELECT a.customer_id AS src, b.customer_id AS dst FROM records a JOIN records b USING (cnp_cui)
    UNION SELECT a.customer_id, b.customer_id
    FROM records a JOIN records b USING (first_name, last_name, city, street, street_nr)""",
)

HIGH_RISK_PAYMENT_REACH = f"""
    WITH RECURSIVE steps AS MATERIALIZED ({_TRANSFERS}),
    reached (account_id, hops, origin_account_id) USING KEY (account_id) AS (
        SELECT account_id, 0, account_id
        FROM {latest("bank_accounts", "account_id")} JOIN {latest("crm_customers", "customer_id")} USING (customer_id)
        WHERE risk_category IN ('VERY_HIGH', 'VERYHIGH')
        UNION ALL
        SELECT dst, min(hops) + 1, min(origin_account_id) FROM reached JOIN steps ON src = account_id
        WHERE dst NOT IN (SELECT account_id FROM recurring.reached) GROUP BY dst)
    FROM reached"""
