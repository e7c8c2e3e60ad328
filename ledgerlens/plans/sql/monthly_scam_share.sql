WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
u AS (SELECT * FROM t WHERE wei IS NOT NULL),
f AS (SELECT *, to_address IN (SELECT address FROM scams) AS hit FROM u)
SELECT month, sum(wei) AS total_wei, coalesce(sum(wei) FILTER (WHERE hit), CAST(0 AS DECIMAL(38,0))) AS scam_wei,
  CAST(coalesce(sum(wei) FILTER (WHERE hit), 0) AS DOUBLE) / nullif(CAST(sum(wei) AS DOUBLE), 0) AS scam_share FROM f GROUP BY month
