"""DuckDB reference queries for the expected output of each job."""

from ledgerlens.operators.detectors.duckdb_sql import ACCOUNTS_BY_DETECTOR, RISK_SCORES
from ledgerlens.operators.duckdb_sql import TRANSFER_LEGS
from ledgerlens.operators.ingest.duckdb_sql import (
    ACCEPTED_LINES,
    DELIVERED_BANK_IDS,
    DELIVERED_HOME_BANKS,
    DELIVERED_TRANSFERS,
    LOAD_SUMMARY,
    PATTERN_LINKS,
    VALUE_COLUMNS_SQL,
)
from ledgerlens.operators.quality.duckdb_sql import REPEATED_TRANSFERS
from ledgerlens.operators.reports import duckdb_sql as reports
from ledgerlens.operators.views import duckdb_sql as views

_LAST_ID = "(SELECT coalesce(max(transaction_id), 0) FROM transfers)"
_NEWEST_FIRST = "txn_time DESC NULLS LAST, transaction_id DESC"

LABELLED_TRANSFERS = f"""
SELECT transaction_id, txn_time, source_account, dest_account, amount_sent, is_laundering,
       coalesce(min(l.pattern_id), if(is_laundering, NULL, 10)) AS pattern_id,
       count(l.pattern_id) AS link_count
FROM {DELIVERED_TRANSFERS} LEFT JOIN ({PATTERN_LINKS}) l USING (transaction_id)
GROUP BY 1, 2, 3, 4, 5, 6
"""

TRANSFERS_AFTER_APPEND = f"""
SELECT transaction_id, {VALUE_COLUMNS_SQL} FROM transfers
UNION ALL SELECT transaction_id + {_LAST_ID}, {VALUE_COLUMNS_SQL} FROM {DELIVERED_TRANSFERS}
"""

UNSEEN_TRANSFERS = f"""
SELECT {_LAST_ID} + row_number() OVER (ORDER BY file_name, line_no) AS transaction_id,
       file_name, line_no, {VALUE_COLUMNS_SQL}
FROM {ACCEPTED_LINES} ANTI JOIN transfers USING ({VALUE_COLUMNS_SQL})
"""

SIZES_WHEN_STOPPED_AND_RESUMED = f"""
SELECT stage, unnest(['banks', 'bank_accounts', 'laundering_patterns', 'transfers']) AS table_name,
       unnest(sizes) AS row_count, unnest(sizes) AS distinct_keys
FROM (
    SELECT unnest(['stopped', 'resumed']) AS stage,
           unnest([[banks, accounts, 8, 0], [banks, accounts, 8, transactions]]) AS sizes
    FROM ({LOAD_SUMMARY})
)
"""

MERGED_KEYS = f"""
SELECT 'banks' AS table_name, bank_id AS row_key, NULL::VARCHAR AS home_bank, false AS is_new
FROM banks
UNION ALL SELECT 'banks', bank_id, NULL, true
FROM ({DELIVERED_BANK_IDS}) ANTI JOIN banks USING (bank_id)
UNION ALL SELECT 'bank_accounts', account_id, bank_id, false FROM bank_accounts
UNION ALL SELECT 'bank_accounts', account_id, bank_id, true
FROM ({DELIVERED_HOME_BANKS}) ANTI JOIN bank_accounts USING (account_id)
"""

LOOKUPS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS lookup, transaction_id, txn_time, source_account, dest_account,
           amount_sent, currency_sent
    FROM transfers WHERE {condition}
    """
    for name, condition in {
        "time": "txn_time::DATE BETWEEN '2022-09-03' AND '2022-09-08'",
        "source": "source_account = '8000EBD30'",
        "dest": "dest_account = '8000EBD30'",
        "amount": "amount_sent BETWEEN 9000 AND 9999.99",
    }.items()
)


def _build_digest_sql(
    name: str, sql: str, key_expr: str, metric_col: str, order_by: str | None = None
) -> str:
    order_by = order_by or f"{metric_col} DESC, {key_expr} NULLS LAST"
    return f"""
    SELECT '{name}' AS report, row_number() OVER (ORDER BY {order_by}) AS position,
           ({key_expr})::VARCHAR AS subject, {metric_col}::DECIMAL(38,2) AS figure
    FROM ({sql})
    """


REPORT_SUMMARY = " UNION ALL ".join(
    [
        _build_digest_sql(
            "deposit_history",
            views.DEPOSIT_HISTORY,
            "transaction_id",
            "amount_sent",
            _NEWEST_FIRST,
        ),
        _build_digest_sql(
            "top_illicit_banks",
            reports.TOP_ILLICIT_BANKS,
            "bank_id",
            "illicit_transactions",
        ),
        _build_digest_sql(
            "account_type_implication",
            reports.ACCOUNT_TYPE_IMPLICATION,
            "account_type",
            "implicated_accounts",
            "implication_rate_percent DESC, account_type",
        ),
        _build_digest_sql(
            "top_launderer_countries",
            reports.TOP_LAUNDERER_COUNTRIES,
            "country",
            "unique_launderer_accounts",
        ),
        _build_digest_sql(
            "peak_laundering_times",
            reports.PEAK_LAUNDERING_TIMES,
            "strftime(txn_time, '%Y-%m-%d %H:%M:%S')",
            "laundering_instance_counter",
            "laundering_instance_counter DESC, txn_time",
        ),
        _build_digest_sql(
            "pattern_frequency", reports.PATTERN_FREQUENCY, "pattern_name", "rate"
        ),
        _build_digest_sql(
            "top_payment_forms", reports.TOP_PAYMENT_FORMS, "form_of_payment", "rate"
        ),
        _build_digest_sql(
            "currency_volume",
            reports.CURRENCY_VOLUME,
            "currency_sent",
            "total_currency_value",
            "currency_sent",
        ),
        _build_digest_sql(
            "illicit_currency_usage", reports.ILLICIT_CURRENCY_USAGE, "currency", "rate"
        ),
        _build_digest_sql(
            "account_pair_activity",
            reports.ACCOUNT_PAIR_ACTIVITY,
            "source_account || '>' || dest_account",
            "illicit_transaction_count",
            "illicit_transaction_count DESC, source_account, dest_account",
        ),
    ]
)

ROLE_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{role}' AS role, row_number() OVER (ORDER BY {_NEWEST_FIRST}) AS position,
           transaction_id, txn_time, amount_sent, currency_sent, {bank_col} AS bank_name
    FROM ({sql})
    """
    for role, sql, bank_col in [
        ("customer", views.CUSTOMER_RECENT_ACTIVITY, "your_bank"),
        ("teller", views.TELLER_FX_FEES, "source_bank_name"),
        ("auditor", views.AUDITOR_ILLICIT_FX, "source_bank_name"),
    ]
)

WORK_LIST = f"""
SELECT detector,
       row_number() OVER (PARTITION BY detector ORDER BY strength DESC, account_id) AS position,
       account_id, strength
FROM (
    SELECT 'detect_' || detector AS detector, account_id, sum(strength)::BIGINT AS strength
    FROM {ACCOUNTS_BY_DETECTOR} GROUP BY ALL
    UNION ALL SELECT 'account_risk_score', account_id, risk_score FROM ({RISK_SCORES})
)
WHERE account_id IS NOT NULL AND strength > 0 QUALIFY position <= 50
"""

SCORE_CHANGES = f"""
WITH all_transfers AS MATERIALIZED ({TRANSFERS_AFTER_APPEND}),
all_accounts AS MATERIALIZED (
    SELECT account_id FROM bank_accounts UNION SELECT account_id FROM ({DELIVERED_HOME_BANKS})
),
rescored AS (
    WITH transfers AS (FROM all_transfers SELECT *, NULL AS pattern_id),
         bank_accounts AS (FROM all_accounts)
    {RISK_SCORES}
)
SELECT account_id, b.risk_score IS NULL AS is_new, coalesce(b.risk_score, 0) AS score_before,
       a.risk_score AS score_after
FROM rescored a LEFT JOIN ({RISK_SCORES}) b USING (account_id) WHERE score_before <> score_after
"""

REPAIR_LOG = f"""
WITH copies AS ({REPEATED_TRANSFERS}),
links AS (
    SELECT DISTINCT transaction_id || '>' || pattern_id AS row_key, original_id,
           transaction_id IN (SELECT transaction_id FROM transfers)
           AND pattern_id IN (SELECT pattern_id FROM laundering_patterns) AS holds
    FROM transfer_patterns LEFT JOIN copies USING (transaction_id)
),
ends AS (
    SELECT source_account AS account_id, source_bank AS bank_id FROM transfers
    UNION SELECT dest_account, dest_bank FROM transfers
)
SELECT 'drop_copy' AS action, transaction_id::VARCHAR AS row_key, original_id::VARCHAR AS new_value
FROM copies
UNION ALL
SELECT 'clear_label', transaction_id::VARCHAR, NULL
FROM transfers ANTI JOIN copies USING (transaction_id)
ANTI JOIN laundering_patterns USING (pattern_id) WHERE pattern_id <> 10
UNION ALL SELECT 'drop_link', row_key, NULL FROM links WHERE NOT holds
UNION ALL
SELECT 'move_link', row_key, original_id::VARCHAR FROM links WHERE holds AND original_id IS NOT NULL
UNION ALL
SELECT 'add_account', account_id, min(bank_id) FROM ends ANTI JOIN bank_accounts USING (account_id)
WHERE account_id IS NOT NULL GROUP BY account_id
UNION ALL
SELECT 'add_bank', bank_id, NULL
FROM (SELECT bank_id FROM ends UNION SELECT bank_id FROM bank_accounts)
ANTI JOIN banks USING (bank_id) WHERE bank_id IS NOT NULL
"""

BALANCES_AFTER_CLOSING = f"""
SELECT account_id, currency, count(*) FILTER (txn_time < DATE '2022-09-01') AS archived_sides,
       count(*) - archived_sides AS live_sides,
       sum(if(txn_time < DATE '2022-09-01', if(is_sent, -amount, amount), 0)) AS opening_balance,
       sum(if(is_sent, -amount, amount)) AS current_balance
FROM {TRANSFER_LEGS} WHERE amount IS NOT NULL AND currency IS NOT NULL GROUP BY account_id, currency
"""
