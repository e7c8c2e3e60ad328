WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
u AS (SELECT * FROM t WHERE wei IS NOT NULL),
m AS (SELECT s.id AS scam_id, s.category, s.address, u.month, u.wei, u.from_address FROM u JOIN scams s ON s.address = u.to_address)
SELECT month,
  coalesce(CAST(sum(wei) FILTER (WHERE category = 'Phishing') AS DOUBLE) / 1e20, 0.0) AS phishing,
  coalesce(CAST(sum(wei) FILTER (WHERE category = 'Scamming') AS DOUBLE) / 1e20, 0.0) AS scamming,
  coalesce(CAST(sum(wei) FILTER (WHERE category = 'Fake ICO') AS DOUBLE) / 1e20, 0.0) AS fake_ico
FROM m WHERE category IN ('Phishing', 'Scamming', 'Fake ICO') GROUP BY month
