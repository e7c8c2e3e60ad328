WITH t AS (SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month, CASE WHEN regexp_matches(trim(value), '^[0-9]{1,38}$') THEN CAST(trim(value) AS DECIMAL(38,0)) END AS wei FROM transactions WHERE block_timestamp IS NOT NULL),
c AS (SELECT address, sha256(bytecode) AS code_hash FROM contracts WHERE address IS NOT NULL AND bytecode IS NOT NULL),
f AS (SELECT code_hash, count(DISTINCT address) AS addresses, count(*) AS listings FROM c GROUP BY code_hash HAVING count(DISTINCT address) >= 2),
m AS (SELECT DISTINCT c.code_hash, c.address FROM c JOIN f ON f.code_hash = c.code_hash),
w AS (SELECT m.code_hash, sum(t.wei) AS total_wei FROM m JOIN t ON t.to_address = m.address WHERE t.wei IS NOT NULL GROUP BY m.code_hash)
SELECT f.code_hash, f.addresses, f.listings, coalesce(w.total_wei, CAST(0 AS DECIMAL(38,0))) AS total_wei FROM f LEFT JOIN w ON w.code_hash = f.code_hash
