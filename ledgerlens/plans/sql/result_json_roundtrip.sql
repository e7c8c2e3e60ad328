WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
u AS (SELECT * FROM t WHERE wei IS NOT NULL),
tot AS (SELECT to_address, sum(wei) AS total_wei FROM u WHERE to_address IS NOT NULL GROUP BY 1)
SELECT c.address, tot.total_wei FROM tot JOIN contracts c ON c.address = tot.to_address
ORDER BY total_wei DESC, address LIMIT 10
