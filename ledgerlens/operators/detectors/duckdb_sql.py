"""DuckDB reference queries for the detectors, written as plain joins that mirror the definitions."""

from ledgerlens.operators.duckdb_sql import ACTIVITY, MOVEMENTS
from ledgerlens.operators.views.duckdb_sql import FIU_EXCHANGE


def follows_sql(later: str, earlier: str) -> str:
    """Return a SQL predicate that is true if transfer `later` follows `earlier` in ledger order."""
    return (
        f"({later}.txn_time, {later}.transaction_id)"
        f" > ({earlier}.txn_time, {earlier}.transaction_id)"
    )


def peak_counterparties_sql(account_col: str, counterparty_col: str, hours: int) -> str:
    """Return SQL for each account's peak distinct counterparty count in a sliding `hours` window."""
    return f"""
    SELECT account_id, max(counterparties) AS peak_counterparties
    FROM (
        SELECT {account_col} AS account_id, count(DISTINCT {counterparty_col}) OVER (
                   PARTITION BY {account_col} ORDER BY txn_time
                   RANGE BETWEEN INTERVAL {hours} HOURS PRECEDING AND CURRENT ROW
               ) AS counterparties
        FROM {MOVEMENTS}
    ) GROUP BY account_id
    """


FAN_OUT = f"""
{peak_counterparties_sql("source_account", "dest_account", 24)} HAVING max(counterparties) >= 8
"""

SMURFING = f"""
{peak_counterparties_sql("dest_account", "source_account", 24)} HAVING max(counterparties) >= 8
"""

CYCLES = f"""
SELECT a.transaction_id AS first_id, b.transaction_id AS second_id, c.transaction_id AS third_id,
       a.source_account AS account_a, b.source_account AS account_b, c.source_account AS account_c,
       a.txn_time AS start_time, c.txn_time AS end_time
FROM {MOVEMENTS} a
JOIN {MOVEMENTS} b ON b.source_account = a.dest_account AND {follows_sql("b", "a")}
     AND b.txn_time <= a.txn_time + INTERVAL 72 HOURS
JOIN {MOVEMENTS} c ON c.source_account = b.dest_account AND c.dest_account = a.source_account
     AND {follows_sql("c", "b")} AND c.txn_time <= a.txn_time + INTERVAL 72 HOURS
"""

STRUCTURING = f"""
SELECT account_id, currency, max(payments) AS peak_count, max(paid) AS peak_total
FROM (
    SELECT source_account AS account_id, currency_sent AS currency,
           count(*) OVER last_day AS payments, sum(amount_sent) OVER last_day AS paid
    FROM {MOVEMENTS} WHERE currency_sent IS NOT NULL AND amount_sent > 0 AND amount_sent < 10000
    WINDOW last_day AS (
        PARTITION BY source_account, currency_sent ORDER BY txn_time
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW
    )
) WHERE payments >= 3 AND paid >= 10000 GROUP BY account_id, currency
"""

DORMANCY = f"""
SELECT w.account_id, w.transaction_id, w.last_active, w.txn_time AS woke_at,
       count(*) AS burst_count
FROM (
    SELECT *, lag(txn_time) OVER (PARTITION BY account_id ORDER BY txn_time, transaction_id)
              AS last_active
    FROM {ACTIVITY} QUALIFY txn_time >= last_active + INTERVAL 720 HOURS
) w
JOIN {ACTIVITY} a ON a.account_id = w.account_id
     AND a.txn_time BETWEEN w.txn_time AND w.txn_time + INTERVAL 24 HOURS
GROUP BY ALL HAVING count(*) >= 3
"""

UNUSUAL_FX = (
    f"SELECT * FROM ({FIU_EXCHANGE}) WHERE pair_count >= 3 AND abs(deviation) > 0.10"
)

RAPID_MOVEMENT = f"""
SELECT * FROM (
    SELECT o.transaction_id AS out_transaction_id, i.transaction_id AS in_transaction_id,
           o.source_account AS account_id, i.amount_received AS amount_in,
           o.amount_sent AS amount_out,
           (epoch_us(o.txn_time) - epoch_us(i.txn_time)) // 60000000 AS minutes_held
    FROM {MOVEMENTS} o
    JOIN {MOVEMENTS} i ON i.dest_account = o.source_account
         AND i.currency_received = o.currency_sent AND {follows_sql("o", "i")}
         AND o.txn_time <= i.txn_time + INTERVAL 24 HOURS
    QUALIFY 1 = row_number() OVER (
        PARTITION BY o.transaction_id ORDER BY i.txn_time DESC, i.transaction_id DESC
    )
) WHERE amount_in > 0 AND amount_out BETWEEN 0.8 * amount_in AND amount_in
"""

ROUND_AMOUNTS = """
SELECT transaction_id, source_account, amount_sent, currency_sent FROM transfers
WHERE amount_sent > 0 AND amount_sent::VARCHAR LIKE '%000.00'
"""

ODD_HOURS = """
SELECT transaction_id, source_account, txn_time, hour(txn_time)::INTEGER AS txn_hour
FROM transfers WHERE txn_time::TIME < TIME '05:00:00'
"""

ACCOUNTS_BY_DETECTOR = f"""(
    SELECT 'fan_out' AS detector, account_id, peak_counterparties AS strength FROM ({FAN_OUT})
    UNION ALL SELECT 'cycles', unnest([account_a, account_b, account_c]), 1 FROM ({CYCLES})
    UNION ALL SELECT 'structuring', account_id, 1 FROM ({STRUCTURING})
    UNION ALL SELECT 'dormancy', account_id, 1 FROM ({DORMANCY})
    UNION ALL SELECT 'unusual_fx', source_account, 1 FROM ({UNUSUAL_FX})
    UNION ALL SELECT 'rapid_movement', account_id, 1 FROM ({RAPID_MOVEMENT})
    UNION ALL SELECT 'round_amounts', source_account, 1 FROM ({ROUND_AMOUNTS})
    UNION ALL SELECT 'smurfing', account_id, peak_counterparties FROM ({SMURFING})
    UNION ALL SELECT 'odd_hours', source_account, 1 FROM ({ODD_HOURS})
)"""

FLAG_NAMES = (
    "fan_out",
    "cycles",
    "structuring",
    "dormancy",
    "unusual_fx",
    "rapid_movement",
    "round_amounts",
    "smurfing",
    "odd_hours",
)

_FLAG_COLUMNS_SQL = ", ".join(
    f"max(if(detector = '{name}', 1, 0)) AS {name}" for name in FLAG_NAMES
)

RISK_SCORES = f"""
SELECT *, 20 * cycles + 15 * (fan_out + structuring + smurfing) + 10 * (unusual_fx + rapid_movement)
          + 5 * (dormancy + round_amounts + odd_hours) AS risk_score
FROM (
    SELECT account_id, {_FLAG_COLUMNS_SQL}
    FROM bank_accounts LEFT JOIN {ACCOUNTS_BY_DETECTOR} USING (account_id) GROUP BY account_id
)
"""

GATHER_SCATTER = f"""
WITH receipts AS (
    SELECT DISTINCT dest_account AS account_id, txn_time AS pivot_time,
           count(DISTINCT source_account) OVER (
               PARTITION BY dest_account ORDER BY txn_time
               RANGE BETWEEN INTERVAL 72 HOURS PRECEDING AND CURRENT ROW
           ) AS sender_count
    FROM {MOVEMENTS} QUALIFY sender_count >= 4
), pivots AS (
    SELECT account_id, pivot_time, sender_count, count(DISTINCT dest_account) AS recipient_count
    FROM receipts JOIN {MOVEMENTS} ON source_account = account_id
         AND txn_time > pivot_time AND txn_time <= pivot_time + INTERVAL 72 HOURS
    GROUP BY ALL HAVING recipient_count >= 4
)
SELECT * FROM pivots QUALIFY pivot_time = min(pivot_time) OVER (PARTITION BY account_id)
"""

SCATTER_GATHER = f"""
SELECT a.source_account AS origin_account, b.dest_account AS target_account,
       count(DISTINCT a.dest_account) AS go_between_count, min(a.txn_time) AS first_time
FROM {MOVEMENTS} a
JOIN {MOVEMENTS} b ON b.source_account = a.dest_account AND b.dest_account <> a.source_account
     AND {follows_sql("b", "a")} AND b.txn_time <= a.txn_time + INTERVAL 72 HOURS
GROUP BY ALL HAVING go_between_count >= 4
"""

BIPARTITE = f"""
WITH paid AS (SELECT DISTINCT txn_time::DATE AS txn_date, source_account, dest_account
              FROM {MOVEMENTS})
SELECT txn_date, a.source_account AS sender_a, b.source_account AS sender_b,
       count(*) AS shared_recipients
FROM paid a JOIN paid b USING (txn_date, dest_account) WHERE a.source_account < b.source_account
GROUP BY ALL HAVING count(*) >= 3
"""

STACK = f"""
WITH paid AS (
    SELECT DISTINCT date_trunc('week', txn_time)::DATE AS week_start, source_account, dest_account
    FROM {MOVEMENTS}
), same_senders AS (
    SELECT week_start, a.dest_account AS account_a, b.dest_account AS account_b,
           count(*) AS shared_senders
    FROM paid a JOIN paid b USING (week_start, source_account)
    WHERE a.dest_account < b.dest_account GROUP BY ALL HAVING count(*) >= 2
), same_recipients AS (
    SELECT week_start, a.source_account AS account_a, b.source_account AS account_b,
           count(*) AS shared_recipients
    FROM paid a JOIN paid b USING (week_start, dest_account)
    WHERE a.source_account < b.source_account GROUP BY ALL HAVING count(*) >= 2
)
SELECT * FROM same_senders JOIN same_recipients USING (week_start, account_a, account_b)
"""

SIMILAR_SENDERS = """
WITH paid AS (
    SELECT *, count(*) OVER (PARTITION BY source_account) AS recipients
    FROM (SELECT DISTINCT source_account, dest_account FROM transfers
          WHERE source_account <> dest_account)
    QUALIFY recipients >= 4
)
SELECT a.source_account AS account_a, b.source_account AS account_b, count(*) AS shared_recipients,
       count(*) / (any_value(a.recipients + b.recipients) - count(*)) AS similarity
FROM paid a JOIN paid b USING (dest_account) WHERE a.source_account < b.source_account
GROUP BY 1, 2 HAVING similarity >= 0.5
"""

LONG_CYCLES = f"""
WITH RECURSIVE chains AS (
    SELECT transaction_id AS opener, source_account AS sender, txn_time AS opened, 1 AS hops,
           dest_account AS holder, txn_time, transaction_id
    FROM {MOVEMENTS}
    UNION
    SELECT opener, sender, opened, hops + 1, m.dest_account, m.txn_time, m.transaction_id
    FROM chains c JOIN {MOVEMENTS} m ON m.source_account = c.holder AND {follows_sql("m", "c")}
         AND m.txn_time <= opened + INTERVAL 72 HOURS
    WHERE hops < 8 AND holder <> sender
)
SELECT opener AS transaction_id, sender AS account_id, hops, txn_time AS returned_at
FROM chains WHERE holder = sender
QUALIFY row_number() OVER (PARTITION BY opener ORDER BY hops, txn_time) = 1
"""

VOLUME_SPIKES = f"""
WITH weekly AS (
    SELECT source_account AS account_id, currency_sent AS currency,
           date_trunc('week', txn_time)::DATE AS week_start,
           count(*) AS transfer_count, sum(amount_sent) AS total_sent
    FROM {MOVEMENTS} WHERE amount_sent > 0 GROUP BY ALL
)
SELECT w.*, count(*) AS active_weeks, max(e.total_sent) AS earlier_peak
FROM weekly w JOIN weekly e USING (account_id, currency)
WHERE w.week_start - e.week_start BETWEEN 1 AND 56
GROUP BY ALL HAVING active_weeks >= 4 AND w.total_sent > 10 * earlier_peak
"""
