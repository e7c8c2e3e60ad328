WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL)
SELECT month, CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_gas_price, count(*) AS tx_count,
  CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS avg_gas_price
FROM t WHERE gas_price IS NOT NULL GROUP BY month
