SELECT number, count(DISTINCT hash) AS hash_count, count(DISTINCT miner) AS miner_count FROM blocks
GROUP BY number HAVING count(DISTINCT hash) >= 2
