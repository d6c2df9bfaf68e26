"""DuckDB SQL equivalents of the reports."""

from ledgerlens.operators.duckdb_sql import (
    EXCHANGES,
    IMPLICATED_ACCOUNTS,
    TRANSFER_LEGS,
)

TOP_ILLICIT_BANKS = """
SELECT bank_id, bank_name, count(*) FILTER (pattern_id <> 10) AS illicit_transactions,
       count(*) AS total_transactions
FROM (SELECT unnest([source_bank, dest_bank]) AS bank_id, pattern_id FROM transfers)
JOIN banks USING (bank_id)
GROUP BY ALL ORDER BY 3 DESC, 1 LIMIT 5
"""

ACCOUNT_TYPE_IMPLICATION = f"""
SELECT account_type, count(*) AS total_accounts,
       count(*) FILTER (account_id IN {IMPLICATED_ACCOUNTS}) AS implicated_accounts,
       100 * implicated_accounts / total_accounts AS implication_rate_percent
FROM bank_accounts WHERE account_type IN ('Individual', 'Corporate')
GROUP BY 1 ORDER BY 4 DESC, 1
"""

TOP_LAUNDERER_COUNTRIES = f"""
SELECT country, count(*) AS unique_launderer_accounts
FROM bank_accounts JOIN banks USING (bank_id)
WHERE account_id IN {IMPLICATED_ACCOUNTS} AND country IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""

PEAK_LAUNDERING_TIMES = """
SELECT txn_time, count(pattern_id) AS laundering_instance_counter FROM transfers
GROUP BY 1 HAVING txn_time IS NOT NULL AND count(pattern_id) > 0 ORDER BY 2 DESC, 1 LIMIT 20
"""

PATTERN_FREQUENCY = """
SELECT pattern_name, count(*) AS rate FROM transfers JOIN laundering_patterns USING (pattern_id)
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""

TOP_PAYMENT_FORMS = """
SELECT form_of_payment, count(pattern_id) AS rate FROM transfers
GROUP BY 1 HAVING form_of_payment IS NOT NULL AND rate > 0 ORDER BY 2 DESC, 1 LIMIT 5
"""

CURRENCY_VOLUME = """
SELECT currency_sent, sum(amount_sent) AS total_currency_value FROM transfers
WHERE txn_time::DATE BETWEEN '2022-09-03' AND '2022-09-08'
GROUP BY 1 HAVING currency_sent IS NOT NULL AND count(amount_sent) > 0 ORDER BY 1
"""

ILLICIT_CURRENCY_USAGE = """
SELECT currency, count(pattern_id) AS rate
FROM (SELECT unnest([currency_sent, currency_received]) AS currency, pattern_id FROM transfers)
GROUP BY 1 HAVING currency IS NOT NULL AND rate > 0 ORDER BY 2 DESC, 1
"""

ACCOUNT_PAIR_ACTIVITY = """
SELECT source_account, dest_account, count(*) AS transaction_count,
       count(*) FILTER (pattern_id BETWEEN 11 AND 18) AS illicit_transaction_count
FROM transfers WHERE source_account || dest_account IS NOT NULL
GROUP BY ALL ORDER BY 4 DESC, 1, 2 LIMIT 20
"""

ILLICIT_RULE_COMPARISON = """
SELECT dimension, dimension_value, count(*) AS total_count, count(pattern_id) AS labelled_count,
       count(*) FILTER (pattern_id <> 10) AS not_normal_count,
       count(*) FILTER (pattern_id BETWEEN 11 AND 18) AS known_count,
       known_count / total_count AS known_share
FROM (
    SELECT unnest(['day', 'hour', 'form_of_payment', 'currency', 'currency']) AS dimension,
           unnest([strftime(txn_time, '%Y-%m-%d'), strftime(txn_time, '%H'), form_of_payment,
                   currency_sent, currency_received]) AS dimension_value,
           pattern_id
    FROM transfers
)
WHERE dimension_value IS NOT NULL GROUP BY 1, 2
"""

COUNTRY_CORRIDORS = """
SELECT scope,
       if(scope IN ('dest', 'total'), '(all)', coalesce(s.country, '(unknown)')) AS source_country,
       if(scope IN ('source', 'total'), '(all)', coalesce(d.country, '(unknown)')) AS dest_country,
       count(*) AS transfer_count, count(*) FILTER (pattern_id BETWEEN 11 AND 18) AS illicit_count,
       illicit_count / transfer_count AS illicit_share,
       count(DISTINCT source_account) AS sender_count
FROM (SELECT *, unnest(['corridor', 'source', 'dest', 'total']) AS scope FROM transfers)
LEFT JOIN banks s ON s.bank_id = source_bank
LEFT JOIN banks d ON d.bank_id = dest_bank
GROUP BY 1, 2, 3
"""

BANK_DOLLAR_VOLUME = f"""
WITH rates AS (
    SELECT currency_sent, median(exchange_rate) AS rate FROM {EXCHANGES}
    WHERE currency_received = 'US Dollar' GROUP BY 1
    UNION ALL SELECT 'US Dollar', 1
), valued AS (
    SELECT *, if(amount_sent > 0, amount_sent::DOUBLE * rate, NULL) AS dollars
    FROM transfers LEFT JOIN rates USING (currency_sent)
)
SELECT source_bank AS bank_id, bank_name, count(*) AS transfer_count,
       count(dollars) AS converted_count, coalesce(sum(dollars), 0) AS sent_dollars,
       coalesce(sum(dollars) FILTER (pattern_id BETWEEN 11 AND 18), 0) AS illicit_dollars
FROM valued LEFT JOIN banks b ON b.bank_id = source_bank
WHERE source_bank IS NOT NULL GROUP BY 1, 2
"""

ACCOUNT_DAILY_BALANCE = f"""
SELECT *, sum(inflow - outflow) OVER (PARTITION BY account_id, currency ORDER BY txn_date)
          AS net_position
FROM (
    SELECT account_id, currency, txn_time::DATE AS txn_date,
           sum(if(is_sent, 0, amount)) AS inflow, sum(if(is_sent, amount, 0)) AS outflow
    FROM {TRANSFER_LEGS} WHERE amount IS NOT NULL AND currency IS NOT NULL AND txn_time IS NOT NULL
    GROUP BY ALL
)
"""
