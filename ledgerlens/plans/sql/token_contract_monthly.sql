WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
k AS (SELECT address, CASE WHEN bool_or(coalesce(is_erc721, false)) THEN 'erc721'
  WHEN bool_or(coalesce(is_erc20, false)) THEN 'erc20' ELSE 'other' END AS kind FROM contracts GROUP BY address)
SELECT t.month, k.kind, count(*) AS tx_count, coalesce(sum(t.wei), CAST(0 AS DECIMAL(38,0))) AS total_wei
FROM t JOIN k ON k.address = t.to_address GROUP BY t.month, k.kind
