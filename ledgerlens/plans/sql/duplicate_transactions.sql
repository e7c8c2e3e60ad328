SELECT hash, count(*) AS row_count, count(DISTINCT block_hash) AS block_count FROM transactions
GROUP BY hash HAVING count(*) >= 2
