WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL)
SELECT from_address, sum(wei) AS total_wei, count(*) AS tx_count FROM t WHERE wei IS NOT NULL
GROUP BY from_address ORDER BY total_wei DESC, from_address LIMIT 10
