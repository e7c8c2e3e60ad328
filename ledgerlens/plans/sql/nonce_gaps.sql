WITH s AS (SELECT DISTINCT from_address, nonce FROM transactions WHERE nonce >= 0),
g AS (SELECT from_address, nonce, lag(nonce, 1, -1) OVER (PARTITION BY from_address ORDER BY nonce) AS before FROM s)
SELECT from_address, before + 1 AS first_missing, nonce - 1 AS last_missing, nonce - before - 1 AS missing_count FROM g WHERE nonce - before > 1
