"""DuckDB SQL subqueries shared by several analyses."""

MOVEMENTS = """(
    SELECT * FROM transfers WHERE txn_time IS NOT NULL AND source_account <> dest_account
)"""

TRANSFER_LEGS = """(
    SELECT true AS is_sent, source_account AS account_id, dest_account AS counterparty,
           amount_sent AS amount, currency_sent AS currency, transaction_id, txn_time, pattern_id
    FROM transfers WHERE source_account IS NOT NULL
    UNION ALL
    SELECT false, dest_account, source_account,
           amount_received, currency_received, transaction_id, txn_time, pattern_id
    FROM transfers WHERE dest_account IS NOT NULL
)"""

ACTIVITY = f"""(
    SELECT DISTINCT account_id, transaction_id, txn_time FROM {TRANSFER_LEGS} WHERE txn_time IS NOT NULL
)"""

IMPLICATED_ACCOUNTS = f"""(
    SELECT DISTINCT account_id FROM {TRANSFER_LEGS} WHERE pattern_id BETWEEN 11 AND 18
)"""

EXCHANGES = """(
    SELECT *, amount_received::DOUBLE / amount_sent::DOUBLE AS exchange_rate FROM transfers
    WHERE currency_sent <> currency_received AND amount_sent > 0 AND amount_received > 0
)"""
