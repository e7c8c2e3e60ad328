WITH sl AS (SELECT file, line_no, f[1] AS scam_id, f[5] AS category, f[7] AS address FROM (SELECT source, file, line_no, string_split(line, ',') AS f FROM export_lines) WHERE source = 'scams' AND len(f) = 8)
SELECT * FROM sl
