WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
f AS (SELECT *, to_address IN (SELECT address FROM contracts) AS hit FROM t)
SELECT month, count(*) AS tx_count, coalesce(sum(wei), CAST(0 AS DECIMAL(38,0))) AS total_wei,
  CAST(sum(wei) AS DOUBLE) / nullif(count(wei), 0) AS avg_value_wei,
  CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / nullif(count(gas_price), 0) AS avg_gas_price,
  count(*) FILTER (WHERE hit) AS contract_tx_count
FROM f GROUP BY month
