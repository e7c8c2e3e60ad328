WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
u AS (SELECT * FROM t WHERE wei IS NOT NULL),
s AS (SELECT month, to_address AS address, sum(wei) AS total_wei FROM u
  WHERE to_address IN (SELECT address FROM contracts) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_wei DESC, address) AS INTEGER) AS rank FROM s)
SELECT month, rank, address, total_wei FROM r WHERE rank <= 3
