WITH paid AS (
  SELECT DISTINCT s.id FROM scams s JOIN transactions t ON t.to_address = s.address
  WHERE t.block_timestamp IS NOT NULL)
SELECT id AS scam_id, count(DISTINCT address) AS address_count FROM scams
WHERE id NOT IN (SELECT id FROM paid) GROUP BY id
