WITH cl AS (SELECT file, line_no, f[1] AS address FROM (SELECT source, file, line_no, string_split(line, ',') AS f FROM export_lines) WHERE source = 'contracts' AND len(f) = 6)
SELECT * FROM cl
