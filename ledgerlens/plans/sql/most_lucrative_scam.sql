WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
u AS (SELECT * FROM t WHERE wei IS NOT NULL),
m AS (SELECT s.id AS scam_id, s.category, s.address, u.month, u.wei, u.from_address FROM u JOIN scams s ON s.address = u.to_address)
SELECT scam_id, CAST(sum(wei) AS DOUBLE) / 1e20 AS value_scaled, count(*) AS tx_count,
  CAST(sum(wei) AS DOUBLE) / 1e20 / count(*) AS avg_scaled FROM m GROUP BY scam_id
ORDER BY avg_scaled DESC, scam_id LIMIT 1
