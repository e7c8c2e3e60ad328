WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
p AS (SELECT least(from_address, to_address) AS address_a, greatest(from_address, to_address) AS address_b,
  from_address < to_address AS a_to_b, wei FROM t WHERE to_address IS NOT NULL AND from_address <> to_address)
SELECT address_a, address_b, count(*) FILTER (WHERE a_to_b) AS a_to_b_count, count(*) FILTER (WHERE NOT a_to_b) AS b_to_a_count,
  coalesce(sum(wei) FILTER (WHERE a_to_b), CAST(0 AS DECIMAL(38,0))) AS a_to_b_wei,
  coalesce(sum(wei) FILTER (WHERE NOT a_to_b), CAST(0 AS DECIMAL(38,0))) AS b_to_a_wei
FROM p GROUP BY address_a, address_b HAVING count(*) FILTER (WHERE a_to_b) > 0 AND count(*) FILTER (WHERE NOT a_to_b) > 0
