"""The ingest steps in DuckDB SQL, omitting random placeholder values, which SQL can't reproduce."""

from ledgerlens.model import PATTERN_IDS, TRANSFER_VALUE_COLUMNS

VALUE_COLUMNS_SQL = ", ".join(TRANSFER_VALUE_COLUMNS)

_WHITESPACE_PATTERN = "[[:space:]]"


def _parse_amount_sql(field: str) -> str:
    number_sql = (
        f"try_cast(regexp_replace({field}, '{_WHITESPACE_PATTERN}', '', 'g') AS DOUBLE)"
    )
    number_pattern = rf"{_WHITESPACE_PATTERN}*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?{_WHITESPACE_PATTERN}*"
    return f"""CASE WHEN regexp_full_match({field}, '{number_pattern}') AND abs({number_sql}) < 1e18
                    THEN try_cast(printf('%.2f', {number_sql}) AS DECIMAL(20,2)) END"""


def _parse_lines_sql(table: str) -> str:
    timestamp_pattern = rf"{_WHITESPACE_PATTERN}*\d{{4}}/\d\d?/\d\d?{_WHITESPACE_PATTERN}+([01]?\d|2[0-3]):\d\d?{_WHITESPACE_PATTERN}*"
    return f"""(
    SELECT *, CASE WHEN len(f) < 11 THEN 'short_row'
                   WHEN txn_time IS NULL THEN 'bad_timestamp'
                   WHEN amount_sent IS NULL OR amount_received IS NULL THEN 'bad_amount'
                   WHEN NOT regexp_full_match(f[11], '{_WHITESPACE_PATTERN}*[+-]?[0-9]+{_WHITESPACE_PATTERN}*')
                   THEN 'bad_flag' END AS reject_reason
    FROM (
        SELECT *, f[2] AS source_bank, f[3] AS source_account, f[4] AS dest_bank,
               f[5] AS dest_account, f[7] AS currency_received, f[9] AS currency_sent,
               f[10] AS form_of_payment, regexp_matches(f[11], '[1-9]') AS is_laundering,
               {_parse_amount_sql("f[6]")} AS amount_received, {_parse_amount_sql("f[8]")} AS amount_sent,
               CASE WHEN regexp_full_match(f[1], '{timestamp_pattern}') AND f[1] NOT LIKE '%0000/%'
                    THEN try_strptime(f[1], '%Y/%m/%d %H:%M') END AS txn_time
        FROM (
            SELECT *, [if(x LIKE '"%",', replace(x[2:-3], '""', '"'), x[1:-2]) FOR x IN
                       regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,]*),')] AS f
            FROM {table}
        )
    ))"""


PARSED_LINES = (
    f"(SELECT * FROM {_parse_lines_sql('transfer_lines')} WHERE line_no <> 1)"
)

ACCEPTED_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE reject_reason IS NULL)"

DELIVERED_TRANSFERS = f"""(
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS transaction_id, {VALUE_COLUMNS_SQL},
           is_laundering
    FROM {ACCEPTED_LINES}
)"""

ACCOUNT_BANK_PAIRS = f"""(
    SELECT DISTINCT unnest([f[3], f[5]]) AS account_id, unnest([f[2], f[4]]) AS bank_id
    FROM {PARSED_LINES} WHERE len(f) >= 11
)"""

REJECTED_LINES = f"""
SELECT file_name, line_no, line_text, reject_reason FROM {PARSED_LINES}
WHERE reject_reason IS NOT NULL
"""

DELIVERED_BANK_IDS = f"SELECT DISTINCT bank_id FROM {ACCOUNT_BANK_PAIRS}"

DELIVERED_HOME_BANKS = f"""
SELECT account_id, min(bank_id) AS bank_id, count(*) AS bank_count FROM {ACCOUNT_BANK_PAIRS}
GROUP BY account_id
"""

PAYMENT_FORMS = f"""
SELECT form_of_payment, count(*) AS line_count FROM {PARSED_LINES} WHERE len(f) >= 11 GROUP BY 1
"""

LOAD_SUMMARY = f"""
WITH pairs AS MATERIALIZED {ACCOUNT_BANK_PAIRS}
SELECT count(*) AS input_rows, count(reject_reason) AS rejected_rows,
       count(*) FILTER (reject_reason IS NULL) AS transactions,
       (SELECT count(DISTINCT bank_id) FROM pairs) AS banks,
       (SELECT count(DISTINCT account_id) FROM pairs) AS accounts,
       (SELECT count(*) FROM pairs) AS account_bank_pairs,
       count(DISTINCT form_of_payment) FILTER (len(f) >= 11) AS payment_methods
FROM {PARSED_LINES}
"""

PATTERN_MEMBERS = f"""
SELECT l.file_name, l.line_no, m.line_no AS begin_line_no,
       (10 + list_position({list(PATTERN_IDS)}, pattern_name))::BIGINT AS pattern_id, pattern_name,
       {VALUE_COLUMNS_SQL}
FROM {_parse_lines_sql("pattern_lines")} l
ASOF JOIN (
    SELECT file_name, line_no,
           regexp_extract(line_text, '^BEGIN LAUNDERING ATTEMPT - ([A-Z-]*)', 1) AS pattern_name
    FROM pattern_lines
    WHERE line_text LIKE 'BEGIN LAUNDERING ATTEMPT - %' OR line_text LIKE 'END LAUNDERING ATTEMPT%'
) m ON l.file_name = m.file_name AND l.line_no >= m.line_no
WHERE reject_reason IS NULL AND pattern_name IN {tuple(PATTERN_IDS)}
"""

PATTERN_LINKS = f"""
SELECT DISTINCT transaction_id, pattern_id
FROM {DELIVERED_TRANSFERS} JOIN ({PATTERN_MEMBERS}) USING ({VALUE_COLUMNS_SQL})
"""

ATTEMPT_PROFILES = f"""
SELECT file_name, begin_line_no, pattern_name, count(*) AS member_count,
       count(is_delivered) AS matched_count,
       len(list_distinct(list(source_account) || list(dest_account))) AS account_count,
       len(list_distinct(list(source_bank) || list(dest_bank))) AS bank_count,
       min(txn_time) AS first_time, max(txn_time) AS last_time
FROM ({PATTERN_MEMBERS})
LEFT JOIN (SELECT DISTINCT {VALUE_COLUMNS_SQL}, true AS is_delivered FROM {ACCEPTED_LINES}) USING ({VALUE_COLUMNS_SQL})
GROUP BY 1, 2, 3
"""
