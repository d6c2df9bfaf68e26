"""DuckDB SQL equivalents of the data quality checks."""

from ledgerlens.model import PRIMARY_KEYS, SCHEMAS
from ledgerlens.operators.ingest.duckdb_sql import VALUE_COLUMNS_SQL


def _primary_key_check_sql(table: str, key: str) -> str:
    return f"""
    SELECT '{table}' AS check_name, 'primary_key' AS kind, count(*) AS rows_checked,
           count(*) - count(DISTINCT ({key})) AS violations FROM {table}"""


def _foreign_key_check_sql(table: str, column: str, valid_keys_sql: str) -> str:
    return f"""
    SELECT '{table}.{column}', 'foreign_key', count(*),
           count({column}) FILTER ({column} NOT IN ({valid_keys_sql})) FROM {table}"""


_BANK_IDS_SQL = "SELECT bank_id FROM banks"
_ACCOUNT_IDS_SQL = "SELECT account_id FROM bank_accounts"
_PATTERN_IDS_SQL = "SELECT pattern_id FROM laundering_patterns"

KEY_VIOLATIONS = " UNION ALL ".join(
    [
        _primary_key_check_sql("banks", "bank_id"),
        _primary_key_check_sql("bank_accounts", "account_id"),
        _primary_key_check_sql("laundering_patterns", "pattern_id"),
        _primary_key_check_sql("transfers", "transaction_id"),
        _primary_key_check_sql("transfer_patterns", "transaction_id, pattern_id"),
        _foreign_key_check_sql("bank_accounts", "bank_id", _BANK_IDS_SQL),
        _foreign_key_check_sql("transfers", "source_bank", _BANK_IDS_SQL),
        _foreign_key_check_sql("transfers", "dest_bank", _BANK_IDS_SQL),
        _foreign_key_check_sql("transfers", "source_account", _ACCOUNT_IDS_SQL),
        _foreign_key_check_sql("transfers", "dest_account", _ACCOUNT_IDS_SQL),
        _foreign_key_check_sql(
            "transfers", "pattern_id", f"{_PATTERN_IDS_SQL} UNION SELECT 10"
        ),
        _foreign_key_check_sql("transfer_patterns", "pattern_id", _PATTERN_IDS_SQL),
        _foreign_key_check_sql(
            "transfer_patterns",
            "transaction_id",
            "SELECT transaction_id FROM transfers",
        ),
    ]
)

REPEATED_TRANSFERS = f"""
SELECT unnest(ids[2:]) AS transaction_id, ids[1] AS original_id, len(ids) AS copies,
       txn_time, amount_sent, currency_sent
FROM (SELECT {VALUE_COLUMNS_SQL}, list_sort(list(transaction_id)) AS ids FROM transfers GROUP BY ALL)
"""

STALE_LABELS = """
SELECT transaction_id, t.pattern_id AS old_pattern_id, min(l.pattern_id) AS new_pattern_id
FROM transfers t JOIN transfer_patterns l USING (transaction_id)
WHERE l.pattern_id IN (SELECT pattern_id FROM laundering_patterns)
GROUP BY 1, 2 HAVING old_pattern_id IS DISTINCT FROM new_pattern_id
"""

FOREIGN_BANK_USE = """
SELECT account_id, bank_id AS home_bank, used_bank, count(*) AS use_count,
       count(*) FILTER (pattern_id BETWEEN 11 AND 18) AS illicit_count,
       min(txn_time) AS first_time, max(txn_time) AS last_time
FROM (SELECT *, unnest([source_account, dest_account]) AS account_id,
             unnest([source_bank, dest_bank]) AS used_bank FROM transfers)
JOIN bank_accounts USING (account_id) WHERE used_bank <> bank_id GROUP BY 1, 2, 3
"""


def _column_profile_sql(table: str, column: str, dtype: str) -> str:
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    normalized = f"translate(trim({column}, ' '), '{uppercase}', '{uppercase.lower()}')"
    variant_count = (
        f"count(DISTINCT {column}) - count(DISTINCT {normalized})"
        if dtype == "string"
        else "NULL"
    )
    formatted = (
        f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
        if dtype == "timestamp_ntz"
        else column
    )
    top_value_clause = f"""FROM {table} WHERE {column} IS NOT NULL
              GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"""
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT {formatted}::VARCHAR {top_value_clause}) AS top_value,
           coalesce((SELECT count(*) {top_value_clause}), 0) AS top_count, {variant_count} AS variant_count
    FROM {table}"""


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(table, *column_ddl.split())
    for table in PRIMARY_KEYS
    for column_ddl in SCHEMAS[table].split(", ")
)
