SELECT miner, CAST(sum(size) AS BIGINT) AS total_size FROM blocks WHERE size IS NOT NULL
GROUP BY miner ORDER BY total_size DESC, miner LIMIT 10
