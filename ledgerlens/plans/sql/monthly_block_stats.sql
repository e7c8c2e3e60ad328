SELECT strftime(make_timestamp(timestamp * 1000000), '%Y-%m') AS month, count(*) AS block_count, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_size,
  CAST(sum(size) AS DOUBLE) / nullif(count(size), 0) AS avg_size, CAST(sum(transaction_count) AS BIGINT) AS chain_tx_count,
  CAST(sum(gas_used) AS DOUBLE) / count(gas_used) AS avg_gas_used
FROM blocks GROUP BY 1
