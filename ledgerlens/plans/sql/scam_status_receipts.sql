WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
m AS (SELECT s.id, s.status, t.wei FROM t JOIN scams s ON s.address = t.to_address WHERE t.wei IS NOT NULL)
SELECT status, CAST(sum(wei) AS DOUBLE) / 1e20 AS value_scaled, count(*) AS tx_count, count(DISTINCT id) AS scam_count
FROM m GROUP BY status
