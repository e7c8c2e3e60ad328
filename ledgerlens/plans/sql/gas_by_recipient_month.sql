WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
g AS (SELECT * FROM t WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND to_address IS NOT NULL)
SELECT to_address, month, CAST(sum(gas) AS BIGINT) AS total_gas, count(*) AS tx_count FROM g GROUP BY 1, 2
