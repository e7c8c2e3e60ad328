WITH RECURSIVE l AS (SELECT DISTINCT id, address FROM scams),
near AS (SELECT DISTINCT a.id AS a, b.id AS b FROM l a JOIN l b ON a.address = b.address UNION SELECT id, id FROM l),
reach AS (SELECT a, b FROM near UNION SELECT r.a, n.b FROM reach r JOIN near n ON n.a = r.b),
m AS (SELECT a AS id, min(b) AS campaign_id FROM reach GROUP BY a),
c AS (SELECT campaign_id, l.id, l.address FROM l JOIN m ON m.id = l.id),
t AS (SELECT to_address, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
p AS (SELECT campaign_id, count(*) AS n, sum(wei) AS wei FROM t JOIN (SELECT DISTINCT campaign_id, address FROM c) d ON d.address = t.to_address WHERE wei IS NOT NULL GROUP BY 1)
SELECT c.campaign_id, count(DISTINCT c.id) AS scam_count, count(DISTINCT c.address) AS address_count,
  coalesce(any_value(p.n), 0) AS tx_count, CAST(coalesce(any_value(p.wei), 0) AS DECIMAL(38,0)) AS total_wei
FROM c LEFT JOIN p ON p.campaign_id = c.campaign_id GROUP BY 1
