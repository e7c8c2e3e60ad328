SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, count(*) AS tx_count
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1 ORDER BY month LIMIT 12
