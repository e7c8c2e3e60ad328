WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL)
SELECT month, count(*) AS creation_count, CAST(sum(gas) AS BIGINT) AS total_gas FROM t WHERE to_address IS NULL GROUP BY month
