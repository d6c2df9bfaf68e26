"""DuckDB reference queries for validating the Spark operators that can be expressed in SQL."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"
_NORMALIZED_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS} AS words FROM benchmark),
sized AS (SELECT *, least(len(words), 10) AS size FROM items WHERE len(words) > 0),
windows AS (
    SELECT item_id, size, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1 : i + size], ' ')
    )) AS passage
    FROM sized
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS first FROM texts),
ahead AS (
    SELECT doc_id, first, list(word) OVER (
        PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM placed
),
passages AS (
    SELECT doc_id, size, first, array_to_string(words[1 : size], ' ') AS passage
    FROM ahead, (SELECT DISTINCT size FROM sized)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
    FROM passages JOIN windows USING (size, passage)
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

# Requires a `held_out` table with the ids of the documents excluded from training.
UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_WORDS}, '')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY 1),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n
"""
