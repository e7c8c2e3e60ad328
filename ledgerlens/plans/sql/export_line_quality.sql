WITH s AS (SELECT source, file, line_no, string_split(line, ',') AS f FROM export_lines),
v AS (SELECT source,
  coalesce(len(f) = CASE source WHEN 'transactions' THEN 15 WHEN 'blocks' THEN 19 WHEN 'contracts' THEN 6 WHEN 'scams' THEN 8 END, false) AS count_ok,
  CASE source WHEN 'transactions' THEN (regexp_matches(f[12], '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(f[12]) AS BIGINT) IS NOT NULL) WHEN 'blocks' THEN (regexp_matches(f[13], '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(f[13]) AS BIGINT) IS NOT NULL) ELSE true END AS numbers_ok FROM s)
SELECT source, count(*) AS total_lines, count(*) FILTER (WHERE NOT count_ok) AS wrong_field_count,
  count(*) FILTER (WHERE count_ok AND NOT numbers_ok) AS bad_number, count(*) FILTER (WHERE count_ok AND numbers_ok) AS kept_lines
FROM v GROUP BY source
