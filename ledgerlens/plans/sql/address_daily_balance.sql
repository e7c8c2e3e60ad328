WITH t AS (SELECT from_address, to_address, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei, CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day FROM transactions WHERE block_timestamp IS NOT NULL),
s AS (SELECT from_address AS address, day, -wei AS wei FROM t WHERE wei IS NOT NULL UNION ALL SELECT to_address, day, wei FROM t WHERE wei IS NOT NULL),
d AS (SELECT address, day, sum(wei) AS net_wei FROM s WHERE address <> '' GROUP BY 1, 2)
SELECT address, day, net_wei, CAST(sum(net_wei) OVER (PARTITION BY address ORDER BY day) AS DECIMAL(38,0)) AS balance_wei FROM d
