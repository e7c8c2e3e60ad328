WITH d AS (SELECT DISTINCT address, lower(trim(unnest(string_split(function_sighashes, ',')))) AS selector FROM contracts),
c AS (SELECT to_address AS address, lower(substr(input, 1, 10)) AS selector, from_address FROM transactions
  WHERE block_timestamp IS NOT NULL AND regexp_matches(input, '^0[xX][0-9a-fA-F]{8}') AND to_address IN (SELECT address FROM contracts))
SELECT address, selector, count(*) AS tx_count, count(DISTINCT from_address) AS callers, (address, selector) IN (SELECT (address, selector) FROM d) AS declared
FROM c GROUP BY 1, 2
