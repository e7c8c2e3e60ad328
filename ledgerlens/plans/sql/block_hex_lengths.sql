SELECT 'sha3_uncles' AS column_name, CAST(coalesce(sum(length(sha3_uncles) - 2), 0) AS BIGINT) AS hex_chars FROM blocks WHERE size IS NOT NULL
UNION ALL
SELECT 'logs_bloom' AS column_name, CAST(coalesce(sum(length(logs_bloom) - 2), 0) AS BIGINT) AS hex_chars FROM blocks WHERE size IS NOT NULL
UNION ALL
SELECT 'transactions_root' AS column_name, CAST(coalesce(sum(length(transactions_root) - 2), 0) AS BIGINT) AS hex_chars FROM blocks WHERE size IS NOT NULL
UNION ALL
SELECT 'state_root' AS column_name, CAST(coalesce(sum(length(state_root) - 2), 0) AS BIGINT) AS hex_chars FROM blocks WHERE size IS NOT NULL
UNION ALL
SELECT 'receipts_root' AS column_name, CAST(coalesce(sum(length(receipts_root) - 2), 0) AS BIGINT) AS hex_chars FROM blocks WHERE size IS NOT NULL
