WITH tl AS (SELECT file, line_no, f[7] AS to_address, CASE WHEN regexp_matches(trim(f[8]), '^[0-9]{1,38}$') THEN CAST(trim(f[8]) AS DECIMAL(38,0)) END AS value, CASE WHEN regexp_matches(f[9], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[9]) AS BIGINT) END AS gas, CASE WHEN regexp_matches(f[10], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[10]) AS BIGINT) END AS gas_price, CASE WHEN regexp_matches(f[12], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[12]) AS BIGINT) END AS block_timestamp FROM (SELECT source, file, line_no, string_split(line, ',') AS f FROM export_lines) WHERE source = 'transactions' AND len(f) = 15 AND (regexp_matches(f[12], '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(f[12]) AS BIGINT) IS NOT NULL)),
bl AS (SELECT file, line_no, f[5] AS sha3_uncles, f[6] AS logs_bloom, f[7] AS transactions_root, f[8] AS state_root, f[9] AS receipts_root, f[10] AS miner, CASE WHEN regexp_matches(f[13], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[13]) AS BIGINT) END AS size FROM (SELECT source, file, line_no, string_split(line, ',') AS f FROM export_lines) WHERE source = 'blocks' AND len(f) = 19 AND (regexp_matches(f[13], '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(f[13]) AS BIGINT) IS NOT NULL)),
cl AS (SELECT file, line_no, f[1] AS address FROM (SELECT source, file, line_no, string_split(line, ',') AS f FROM export_lines) WHERE source = 'contracts' AND len(f) = 6),
sl AS (SELECT file, line_no, f[1] AS scam_id, f[5] AS category, f[7] AS address FROM (SELECT source, file, line_no, string_split(line, ',') AS f FROM export_lines) WHERE source = 'scams' AND len(f) = 8),
k AS (SELECT 'transactions' AS source, count(*) AS n FROM tl UNION ALL SELECT 'blocks', count(*) FROM bl
  UNION ALL SELECT 'contracts', count(*) FROM cl UNION ALL SELECT 'scams', count(*) FROM sl)
SELECT e.source, count(*) AS lines_read, CAST(any_value(coalesce(k.n, 0)) AS BIGINT) AS rows_kept
FROM export_lines e LEFT JOIN k ON k.source = e.source GROUP BY e.source
