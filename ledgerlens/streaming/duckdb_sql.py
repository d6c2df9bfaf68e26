"""DuckDB reference queries for each streaming job's output after all transfers have arrived."""

from ledgerlens.operators.duckdb_sql import (
    ACTIVITY,
    EXCHANGES,
    MOVEMENTS,
    TRANSFER_LEGS,
)
from ledgerlens.operators.ingest.duckdb_sql import ACCEPTED_LINES, VALUE_COLUMNS_SQL
from ledgerlens.operators.views.duckdb_sql import AUDITOR

LOADED_LINES = f"SELECT file_name, line_no, {VALUE_COLUMNS_SQL}, is_laundering FROM {ACCEPTED_LINES}"

DAILY_CURRENCY_VOLUME = """
SELECT txn_time::DATE AS txn_date, currency_sent, count(*) AS transfer_count,
       sum(amount_sent) AS total_sent,
       count(*) FILTER (pattern_id BETWEEN 11 AND 18) AS illicit_count,
       sum(if(pattern_id BETWEEN 11 AND 18, amount_sent, 0)) AS illicit_sent
FROM transfers WHERE txn_time IS NOT NULL AND amount_sent IS NOT NULL AND currency_sent IS NOT NULL
GROUP BY 1, 2
"""

DISTINCT_ILLICIT_SWITCHES = f"""
SELECT * EXCLUDE (transaction_id, legal_status, currency_switch) FROM ({AUDITOR})
WHERE legal_status = 'ILLICIT' AND currency_switch = 1
  AND transaction_id IN (SELECT min(transaction_id) FROM transfers GROUP BY {VALUE_COLUMNS_SQL}, pattern_id)
"""

FAN_ALERTS = f"""
SELECT account_id, if(is_sent, 'out', 'in') AS direction,
       time_bucket(INTERVAL 6 HOURS, txn_time) - to_hours(earlier) AS period_start,
       count(DISTINCT counterparty) AS counterparties
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM {TRANSFER_LEGS})
WHERE txn_time IS NOT NULL AND account_id <> counterparty
GROUP BY 1, 2, 3 HAVING counterparties >= 8
"""

STRUCTURING_ALERTS = f"""
SELECT account_id, currency, txn_date, count(*) AS transfer_count, sum(amount_sent) AS total_sent,
       min(txn_time) FILTER (has_crossed) AS crossed_at
FROM (
    SELECT source_account AS account_id, currency_sent AS currency, txn_time::DATE AS txn_date,
           txn_time, amount_sent,
           count(*) OVER so_far >= 3 AND sum(amount_sent) OVER so_far >= 10000 AS has_crossed
    FROM {MOVEMENTS} WHERE currency_sent IS NOT NULL AND amount_sent > 0 AND amount_sent < 10000
    WINDOW so_far AS (PARTITION BY source_account, currency_sent, txn_time::DATE ORDER BY txn_time)
) GROUP BY 1, 2, 3 HAVING bool_or(has_crossed)
"""

UNUSUAL_RATE_ALERTS = f"""
SELECT transaction_id, source_account, currency_sent, currency_received, exchange_rate, median_rate,
       exchange_rate / median_rate - 1 AS deviation
FROM {EXCHANGES}
JOIN (
    SELECT currency_sent, currency_received, median(exchange_rate) AS median_rate FROM {EXCHANGES}
    WHERE txn_time < '2022-09-01' GROUP BY 1, 2 HAVING count(*) >= 3
) USING (currency_sent, currency_received)
WHERE abs(deviation) > 0.10
"""

ACTIVITY_BURSTS = f"""
WITH gaps AS (
    SELECT *, lag(txn_time) OVER (PARTITION BY account_id ORDER BY txn_time, transaction_id)
              AS previous
    FROM {ACTIVITY}
), numbered AS (
    SELECT *, count(*) FILTER (txn_time > previous + INTERVAL 24 HOURS)
              OVER (PARTITION BY account_id ORDER BY txn_time, transaction_id) AS burst
    FROM gaps
)
SELECT account_id, min(txn_time) AS first_time, max(txn_time) AS last_time,
       count(*) AS transfer_count,
       bool_or(txn_time >= previous + INTERVAL 720 HOURS) AS after_dormancy
FROM numbered GROUP BY account_id, burst HAVING count(*) >= 3
"""
