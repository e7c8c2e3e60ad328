SELECT DISTINCT hash, number, column_name, length FROM (
  SELECT hash, number, 'sha3_uncles' AS column_name, CAST(length(sha3_uncles) AS INTEGER) AS length FROM blocks
  WHERE sha3_uncles IS NULL OR NOT regexp_full_match(sha3_uncles, '0x[0-9a-f]{64}')
UNION ALL
  SELECT hash, number, 'logs_bloom' AS column_name, CAST(length(logs_bloom) AS INTEGER) AS length FROM blocks
  WHERE logs_bloom IS NULL OR NOT regexp_full_match(logs_bloom, '0x[0-9a-f]{512}')
UNION ALL
  SELECT hash, number, 'transactions_root' AS column_name, CAST(length(transactions_root) AS INTEGER) AS length FROM blocks
  WHERE transactions_root IS NULL OR NOT regexp_full_match(transactions_root, '0x[0-9a-f]{64}')
UNION ALL
  SELECT hash, number, 'state_root' AS column_name, CAST(length(state_root) AS INTEGER) AS length FROM blocks
  WHERE state_root IS NULL OR NOT regexp_full_match(state_root, '0x[0-9a-f]{64}')
UNION ALL
  SELECT hash, number, 'receipts_root' AS column_name, CAST(length(receipts_root) AS INTEGER) AS length FROM blocks
  WHERE receipts_root IS NULL OR NOT regexp_full_match(receipts_root, '0x[0-9a-f]{64}')
UNION ALL
  SELECT hash, number, 'miner' AS column_name, CAST(length(miner) AS INTEGER) AS length FROM blocks
  WHERE miner IS NULL OR NOT regexp_full_match(miner, '0x[0-9a-f]{40}')
)
