SELECT strftime(make_timestamp(timestamp * 1000000), '%Y-%m') AS month, count(*) AS block_count,
  avg(CAST(gas_used AS DOUBLE) / nullif(CAST(gas_limit AS DOUBLE), 0)) AS avg_fullness FROM blocks GROUP BY 1
