WITH t AS (SELECT *, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei,
  CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day FROM transactions WHERE block_timestamp IS NOT NULL)
SELECT day, CAST(day - DATE '2017-10-16' AS INT) AS day_offset, day BETWEEN DATE '2017-09-16' AND DATE '2017-11-15' AS in_window, count(*) AS tx_count,
  coalesce(sum(wei), CAST(0 AS DECIMAL(38,0))) AS total_wei, CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / nullif(count(gas_price), 0) AS avg_gas_price
FROM t GROUP BY 1
