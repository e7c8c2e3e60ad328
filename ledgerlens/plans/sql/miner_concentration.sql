WITH b AS (SELECT miner, strftime(make_timestamp(timestamp * 1000000), '%Y-%m') AS month, count(*) AS n FROM blocks GROUP BY 1, 2),
s AS (SELECT month, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY month) AS share FROM b)
SELECT month, count(*) AS miners, max(share) AS top_share, sum(share * share) AS hhi FROM s GROUP BY month
