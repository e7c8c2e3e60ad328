WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL)
SELECT to_address AS address, count(*) AS tx_count FROM t
WHERE to_address IN (SELECT address FROM contracts) GROUP BY 1 ORDER BY tx_count DESC, address LIMIT 10
