WITH b AS (SELECT miner, strftime(make_timestamp(timestamp * 1000000), '%Y-%m') AS month, count(*) AS block_count, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_size
  FROM blocks GROUP BY 1, 2)
SELECT miner, month, block_count, total_size,
  CAST(block_count AS DOUBLE) / sum(block_count) OVER (PARTITION BY month) AS block_share FROM b
