"""DuckDB reference queries for detector evaluation and case files."""

from ledgerlens.operators.detectors.duckdb_sql import (
    FLAG_NAMES,
    RISK_SCORES,
    peak_counterparties_sql,
)
from ledgerlens.operators.duckdb_sql import IMPLICATED_ACCOUNTS, TRANSFER_LEGS

DETECTOR_BACKTEST = f"""
SELECT signal_name, count(*) FILTER (raised AND implicated) AS true_positives,
       count(*) FILTER (raised AND NOT implicated) AS false_positives,
       count(*) FILTER (NOT raised AND implicated) AS false_negatives,
       true_positives / nullif(count(*) FILTER (raised), 0) AS precision_rate,
       true_positives / nullif(count(*) FILTER (implicated), 0) AS recall_rate
FROM (
    SELECT account_id IN {IMPLICATED_ACCOUNTS} AS implicated,
           unnest({[*FLAG_NAMES, "score_25", "score_50", "score_75"]}) AS signal_name,
           unnest([{", ".join(f"{name} = 1" for name in FLAG_NAMES)},
                   risk_score >= 25, risk_score >= 50, risk_score >= 75]) AS raised
    FROM ({RISK_SCORES})
) GROUP BY signal_name
"""

FAN_THRESHOLD_GRID = " UNION ALL ".join(
    f"""
    SELECT '{detector}' AS detector, {hours} AS span_hours, {threshold} AS min_counterparties,
           count(*) AS flagged_accounts,
           count(*) FILTER (account_id IN {IMPLICATED_ACCOUNTS}) AS flagged_implicated
    FROM ({peak_counterparties_sql(*account_cols, hours)}) WHERE peak_counterparties >= {threshold}
    """
    for detector, account_cols in {
        "fan_out": ("source_account", "dest_account"),
        "smurfing": ("dest_account", "source_account"),
    }.items()
    for hours in (6, 24, 72)
    for threshold in (4, 8, 16)
)

CASE_FILES = f"""
WITH illicit AS (
    SELECT DISTINCT account_id, counterparty, transaction_id, txn_time, pattern_name
    FROM {TRANSFER_LEGS} LEFT JOIN laundering_patterns USING (pattern_id)
    WHERE pattern_id BETWEEN 11 AND 18
), partners AS (
    SELECT account_id, list(counterparty ORDER BY shared DESC, counterparty)[1:5] AS top_partners
    FROM (SELECT account_id, counterparty, count(*) AS shared FROM illicit
          WHERE counterparty <> account_id GROUP BY ALL)
    GROUP BY account_id
), digest AS (
    SELECT account_id, count(*) AS illicit_count, min(txn_time) AS first_time,
           max(txn_time) AS last_time, list_sort(list_distinct(list(pattern_name))) AS pattern_names
    FROM illicit GROUP BY account_id
)
SELECT account_id, account_type, country, risk_score, illicit_count, first_time, last_time,
       pattern_names, coalesce(top_partners, []) AS top_partners
FROM digest
LEFT JOIN partners USING (account_id)
LEFT JOIN bank_accounts USING (account_id)
LEFT JOIN banks USING (bank_id)
LEFT JOIN ({RISK_SCORES}) USING (account_id)
"""

COVERAGE_BY_PATTERN = f"""
SELECT pattern_id, pattern_name, detector, count(DISTINCT account_id) AS accounts,
       count(DISTINCT account_id) FILTER (flag > 0) AS flagged_accounts,
       flagged_accounts / accounts AS recall_rate
FROM (
    SELECT account_id, unnest({[*FLAG_NAMES, "any"]}) AS detector,
           unnest([{", ".join(FLAG_NAMES)}, risk_score]) AS flag
    FROM ({RISK_SCORES})
)
JOIN {TRANSFER_LEGS} USING (account_id) LEFT JOIN laundering_patterns USING (pattern_id)
WHERE pattern_id BETWEEN 11 AND 18 GROUP BY 1, 2, 3
"""
