"""DuckDB SQL implementations of the network analyses that have a unique correct result."""

from ledgerlens.operators.detectors.duckdb_sql import RAPID_MOVEMENT, follows_sql
from ledgerlens.operators.duckdb_sql import (
    IMPLICATED_ACCOUNTS,
    MOVEMENTS,
    TRANSFER_LEGS,
)

LAUNDERING_RINGS = f"""
WITH RECURSIVE ties AS MATERIALIZED (
    SELECT * FROM {TRANSFER_LEGS} WHERE pattern_id BETWEEN 11 AND 18 AND account_id <> counterparty
), rings (account_id, ring_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, account_id FROM ties
    UNION ALL
    SELECT counterparty, min(r.ring_id)
    FROM rings r JOIN ties USING (account_id)
    JOIN recurring.rings known ON known.account_id = counterparty AND r.ring_id < known.ring_id
    GROUP BY counterparty
)
SELECT account_id, ring_id, count(*) OVER ring AS ring_accounts,
       (sum(count(*) FILTER (is_sent)) OVER ring)::BIGINT AS ring_transfers
FROM rings JOIN ties USING (account_id) GROUP BY 1, 2 WINDOW ring AS (PARTITION BY ring_id)
"""

PASS_THROUGH_CHAINS = f"""
WITH RECURSIVE steps AS MATERIALIZED ({RAPID_MOVEMENT}), climbs AS (
    SELECT out_transaction_id AS last_id, in_transaction_id AS first_id, 2 AS hops FROM steps
    WHERE out_transaction_id NOT IN (SELECT in_transaction_id FROM steps)
    UNION ALL
    SELECT last_id, in_transaction_id, hops + 1
    FROM climbs JOIN steps ON out_transaction_id = first_id
)
SELECT last_id, first_id, hops, f.source_account AS origin_account, l.dest_account AS final_account,
       f.txn_time AS start_time, l.txn_time AS end_time
FROM climbs
JOIN transfers f ON f.transaction_id = first_id
JOIN transfers l ON l.transaction_id = last_id
QUALIFY hops = max(hops) OVER (PARTITION BY last_id)
"""

TRACED_FUNDS = f"""
WITH RECURSIVE reached USING KEY (transaction_id) AS (
    SELECT transaction_id, txn_time, source_account, dest_account, 0 AS hops
    FROM {MOVEMENTS} WHERE pattern_id BETWEEN 11 AND 18
    UNION ALL
    SELECT DISTINCT m.transaction_id, m.txn_time, m.source_account, m.dest_account, hops + 1
    FROM reached r JOIN {MOVEMENTS} m ON m.source_account = r.dest_account AND {follows_sql("m", "r")}
         AND m.txn_time <= r.txn_time + INTERVAL 24 HOURS
    WHERE m.transaction_id NOT IN (SELECT transaction_id FROM recurring.reached)
)
SELECT * FROM reached WHERE hops > 0
"""

DISTANCE_TO_ILLICIT = f"""
WITH RECURSIVE reached USING KEY (account_id) AS (
    SELECT account_id, 0 AS distance, account_id AS nearest_account FROM {IMPLICATED_ACCOUNTS}
    UNION ALL
    SELECT counterparty, min(distance) + 1, min(nearest_account)
    FROM reached JOIN {TRANSFER_LEGS} USING (account_id)
    WHERE counterparty NOT IN (SELECT account_id FROM recurring.reached) GROUP BY counterparty
)
SELECT account_id, distance, nearest_account FROM bank_accounts LEFT JOIN reached USING (account_id)
"""
