"""DuckDB SQL implementations of the role views and role reports."""

from ledgerlens.operators.duckdb_sql import EXCHANGES, TRANSFER_LEGS

_TRANSFERS_WITH_BANKS = """(
    SELECT t.*, s.bank_name AS source_bank_name, s.country AS source_bank_country,
           d.bank_name AS dest_bank_name, d.country AS dest_bank_country,
           if(source_account = dest_account, 'Deposit', 'Transfer') AS type_of_transaction,
           if(currency_sent <> currency_received, 1, 0) AS currency_switch
    FROM transfers t
    LEFT JOIN banks s ON s.bank_id = t.source_bank
    LEFT JOIN banks d ON d.bank_id = t.dest_bank
)"""

_ORDER_BY_NEWEST = "ORDER BY txn_time DESC NULLS LAST, transaction_id DESC"

SOURCE_CUSTOMER = f"""
SELECT transaction_id, txn_time, source_account AS your_account, account_type AS your_account_type,
       source_bank_name AS your_bank, type_of_transaction, amount_sent, currency_sent,
       form_of_payment, dest_account AS sent_to,
       if(txn_time IS NULL OR amount_received IS NULL, 'Pending', 'Completed') AS transaction_status
FROM {_TRANSFERS_WITH_BANKS} LEFT JOIN bank_accounts ON account_id = source_account
"""

TELLER = f"""
SELECT transaction_id, txn_time, amount_sent, currency_sent, amount_received, currency_received,
       source_account, COLUMNS('^source_bank_'), dest_account, COLUMNS('^dest_bank_'),
       type_of_transaction, (amount_sent - amount_received)::DECIMAL(38,2) AS fees, currency_switch
FROM {_TRANSFERS_WITH_BANKS}
"""

AUDITOR = f"""
SELECT transaction_id, txn_time, amount_sent, currency_sent, amount_received, currency_received,
       COLUMNS('_bank_'), pattern_name,
       if(pattern_id BETWEEN 11 AND 18, 'ILLICIT', 'LEGAL') AS legal_status, currency_switch
FROM {_TRANSFERS_WITH_BANKS} LEFT JOIN laundering_patterns USING (pattern_id)
"""

RISK_ANALYST = """
SELECT transaction_id, l.pattern_id, pattern_name,
       CASE WHEN l.pattern_id IN (13, 14, 18) THEN 3
            WHEN l.pattern_id IN (11, 12, 16, 17) THEN 2 ELSE 1 END AS severity,
       txn_time, source_account, dest_account, amount_sent, currency_sent
FROM transfer_patterns l
JOIN transfers USING (transaction_id)
JOIN laundering_patterns p ON p.pattern_id = l.pattern_id
"""

COMPLIANCE_OFFICER = f"""
SELECT account_id, currency,
       count(*) FILTER (is_sent) AS sent_count,
       coalesce(sum(amount) FILTER (is_sent), 0)::DECIMAL(38,2) AS sent_total,
       count(*) FILTER (NOT is_sent) AS received_count,
       coalesce(sum(amount) FILTER (NOT is_sent), 0)::DECIMAL(38,2) AS received_total,
       count(*) FILTER (pattern_id BETWEEN 11 AND 18) AS illicit_count,
       illicit_count > 0 AS is_flagged
FROM {TRANSFER_LEGS} GROUP BY account_id, currency
"""

FIU_EXCHANGE = f"""
SELECT transaction_id, txn_time, source_account, dest_account,
       amount_sent, currency_sent, amount_received, currency_received, exchange_rate,
       median(exchange_rate) OVER pair AS median_rate, count(*) OVER pair AS pair_count,
       exchange_rate / median_rate - 1 AS deviation
FROM {EXCHANGES} WINDOW pair AS (PARTITION BY currency_sent, currency_received)
"""

DEPOSIT_HISTORY = f"""
SELECT * FROM ({SOURCE_CUSTOMER})
WHERE sent_to = your_account AND your_account IN ('8000EBD30', '8016BBF90', '800128AC0')
{_ORDER_BY_NEWEST}
"""

CUSTOMER_RECENT_ACTIVITY = f"""
SELECT transaction_id, txn_time, type_of_transaction, amount_sent, currency_sent, sent_to,
       form_of_payment, your_account_type, your_bank, transaction_status
FROM ({SOURCE_CUSTOMER}) WHERE your_account IN ('8000EBD30', '80012FE00')
{_ORDER_BY_NEWEST} LIMIT 10
"""

TELLER_FX_FEES = f"""
SELECT * FROM ({TELLER}) WHERE currency_sent <> currency_received AND amount_sent > amount_received
{_ORDER_BY_NEWEST} LIMIT 50
"""

AUDITOR_ILLICIT_FX = f"""
SELECT * EXCLUDE (currency_switch) FROM ({AUDITOR})
WHERE currency_sent <> currency_received AND legal_status = 'ILLICIT'
{_ORDER_BY_NEWEST} LIMIT 50
"""
