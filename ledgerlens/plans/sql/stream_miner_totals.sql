SELECT miner, count(*) AS block_count, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_size FROM blocks GROUP BY miner
