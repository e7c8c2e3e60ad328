WITH b AS (SELECT hash, min(timestamp) AS ts, min(transaction_count) AS n FROM blocks GROUP BY hash),
e AS (SELECT b.ts, b.n, (SELECT count(DISTINCT t.hash) FROM transactions t WHERE t.block_hash = b.hash) AS exported FROM b)
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month, count(*) AS block_count, CAST(sum(n) AS BIGINT) AS chain_tx_count,
  CAST(sum(exported) AS BIGINT) AS exported_tx_count, CAST(sum(exported) AS DOUBLE) / nullif(sum(n), 0) AS coverage,
  count(*) FILTER (exported = n) AS complete_blocks FROM e GROUP BY 1
