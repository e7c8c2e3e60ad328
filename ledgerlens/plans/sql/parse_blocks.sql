WITH bl AS (SELECT file, line_no, f[5] AS sha3_uncles, f[6] AS logs_bloom, f[7] AS transactions_root, f[8] AS state_root, f[9] AS receipts_root, f[10] AS miner, CASE WHEN regexp_matches(f[13], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[13]) AS BIGINT) END AS size FROM (SELECT source, file, line_no, string_split(line, ',') AS f FROM export_lines) WHERE source = 'blocks' AND len(f) = 19 AND (regexp_matches(f[13], '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(f[13]) AS BIGINT) IS NOT NULL))
SELECT * FROM bl
