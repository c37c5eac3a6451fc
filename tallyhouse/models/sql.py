"""DuckDB reference query that computes the expected forecast from the source tables."""

from __future__ import annotations

from tallyhouse.plans.sql import BOOKED_PAYMENTS, date_id

PAYMENT_VOLUME_FORECAST = f"""
    WITH kept AS (
        SELECT branch_id, payment_id, transaction_date - DATE '2025-01-01' AS t
        FROM {BOOKED_PAYMENTS} WHERE branch_id IS NOT NULL AND t BETWEEN 0 AND 89),
    counts AS (
        SELECT branch_id, t, mod(t, 7) AS weekday, count(payment_id) AS y
        FROM (SELECT branch_id, unnest(range(90)) AS t FROM (SELECT DISTINCT branch_id FROM kept))
        LEFT JOIN kept USING (branch_id, t) GROUP BY ALL),
    means AS (SELECT branch_id, weekday, avg(t) AS mean_t, avg(y) AS mean_y FROM counts GROUP BY ALL),
    slopes AS (
        SELECT branch_id, sum((t - mean_t) * y) / sum((t - mean_t) ** 2) AS slope
        FROM counts JOIN means USING (branch_id, weekday) GROUP BY ALL),
    fitted AS (
        SELECT branch_id, DATE '2025-01-01' + t::INTEGER AS day, mean_y + slope * (t - mean_t) AS y
        FROM (SELECT *, unnest(range(90, 104)) AS t FROM slopes) JOIN means USING (branch_id) WHERE weekday = mod(t, 7))
    SELECT branch_id, {date_id("day")} AS date_id, if(abs(y) <= 1e-9, 0, y) AS forecast FROM fitted"""
