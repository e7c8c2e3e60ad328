WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
u AS (SELECT * FROM t WHERE wei IS NOT NULL),
sa AS (SELECT address, count(DISTINCT id) AS scam_count FROM scams GROUP BY address)
SELECT sa.address, sum(u.wei) AS total_wei, count(*) AS tx_count, sa.scam_count FROM u JOIN sa ON sa.address = u.to_address
GROUP BY sa.address, sa.scam_count
