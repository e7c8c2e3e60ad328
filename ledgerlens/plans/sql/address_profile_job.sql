WITH t AS (SELECT *, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei, CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day FROM transactions WHERE block_timestamp IS NOT NULL),
s AS (SELECT from_address AS address, to_address AS other, wei, day, 1 AS sent FROM t UNION ALL SELECT to_address, from_address, wei, day, 0 FROM t),
a AS (SELECT address FROM s UNION SELECT address FROM contracts UNION SELECT address FROM scams UNION SELECT miner FROM blocks),
g AS (SELECT address, sum(sent) AS sent_count, sum(1 - sent) AS received_count, sum(wei) FILTER (sent = 1) AS sent_wei, sum(wei) FILTER (sent = 0) AS received_wei,
  count(DISTINCT CASE WHEN other <> '' AND other <> address THEN other END) AS partners, min(day) AS first_seen, max(day) AS last_seen FROM s GROUP BY 1)
SELECT a.address, a.address IN (SELECT address FROM contracts) AS is_contract, a.address IN (SELECT address FROM scams) AS is_scam,
  a.address IN (SELECT miner FROM blocks) AS is_miner, CAST(coalesce(sent_count, 0) AS BIGINT) AS sent_count, CAST(coalesce(received_count, 0) AS BIGINT) AS received_count,
  CAST(coalesce(sent_wei, 0) AS DECIMAL(38,0)) AS sent_wei, CAST(coalesce(received_wei, 0) AS DECIMAL(38,0)) AS received_wei,
  coalesce(partners, 0) AS partners, first_seen, last_seen FROM a LEFT JOIN g ON g.address = a.address WHERE a.address <> ''
