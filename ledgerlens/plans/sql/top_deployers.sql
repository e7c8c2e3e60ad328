SELECT from_address, count(*) AS creation_count, CAST(sum(gas) AS BIGINT) AS total_gas FROM transactions
WHERE block_timestamp IS NOT NULL AND to_address IS NULL
GROUP BY from_address ORDER BY creation_count DESC, from_address LIMIT 10
