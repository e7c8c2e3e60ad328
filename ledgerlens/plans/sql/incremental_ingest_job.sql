WITH tl AS (SELECT file, line_no, f[7] AS to_address, CASE WHEN regexp_matches(trim(f[8]), '^[0-9]{1,38}$') THEN CAST(trim(f[8]) AS DECIMAL(38,0)) END AS value, CASE WHEN regexp_matches(f[9], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[9]) AS BIGINT) END AS gas, CASE WHEN regexp_matches(f[10], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[10]) AS BIGINT) END AS gas_price, CASE WHEN regexp_matches(f[12], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[12]) AS BIGINT) END AS block_timestamp FROM (SELECT source, file, line_no, string_split(line, ',') AS f FROM export_lines) WHERE source = 'transactions' AND len(f) = 15 AND (regexp_matches(f[12], '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(f[12]) AS BIGINT) IS NOT NULL))
SELECT * FROM tl
