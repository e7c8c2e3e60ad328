SELECT address, count(*) AS listings FROM contracts c
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.block_timestamp IS NOT NULL AND t.to_address = c.address)
GROUP BY address
