WITH bl AS (SELECT file, line_no, f[5] AS sha3_uncles, f[6] AS logs_bloom, f[7] AS transactions_root, f[8] AS state_root, f[9] AS receipts_root, f[10] AS miner, CASE WHEN regexp_matches(f[13], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[13]) AS BIGINT) END AS size FROM (SELECT source, file, line_no, string_split(line, ',') AS f FROM export_lines) WHERE source = 'blocks' AND len(f) = 19 AND (regexp_matches(f[13], '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(f[13]) AS BIGINT) IS NOT NULL)),
l AS (
SELECT 'sha3_uncles' AS column_name, CAST(coalesce(sum(length(sha3_uncles) - 2), 0) AS BIGINT) AS hex_chars FROM bl
UNION ALL
SELECT 'logs_bloom' AS column_name, CAST(coalesce(sum(length(logs_bloom) - 2), 0) AS BIGINT) AS hex_chars FROM bl
UNION ALL
SELECT 'transactions_root' AS column_name, CAST(coalesce(sum(length(transactions_root) - 2), 0) AS BIGINT) AS hex_chars FROM bl
UNION ALL
SELECT 'state_root' AS column_name, CAST(coalesce(sum(length(state_root) - 2), 0) AS BIGINT) AS hex_chars FROM bl
UNION ALL
SELECT 'receipts_root' AS column_name, CAST(coalesce(sum(length(receipts_root) - 2), 0) AS BIGINT) AS hex_chars FROM bl),
all_rows AS (SELECT * FROM l UNION ALL SELECT 'TOTAL', CAST(sum(hex_chars) AS BIGINT) FROM l)
SELECT column_name, hex_chars, hex_chars * 4 AS bits, CAST(hex_chars AS DOUBLE) / 2 AS bytes FROM all_rows
