WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
f AS (SELECT month, to_address IN (SELECT address FROM contracts) AS hit FROM t)
SELECT month, count(*) AS tx_count, count(*) FILTER (WHERE hit) AS contract_tx_count,
  CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS contract_share FROM f GROUP BY month
