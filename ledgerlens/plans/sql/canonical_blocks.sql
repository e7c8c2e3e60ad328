WITH RECURSIVE b AS (SELECT hash, min(number) AS number, min(parent_hash) AS parent_hash FROM blocks GROUP BY hash),
down AS (
  SELECT hash, hash AS root, CAST(0 AS BIGINT) AS depth FROM b WHERE parent_hash IS NULL OR parent_hash NOT IN (SELECT hash FROM b)
  UNION ALL SELECT b.hash, down.root, down.depth + 1 FROM down JOIN b ON b.parent_hash = down.hash),
tips AS (SELECT hash FROM down QUALIFY row_number() OVER (PARTITION BY root ORDER BY depth DESC, hash) = 1),
up AS (SELECT hash FROM tips UNION ALL SELECT b.parent_hash FROM up JOIN b ON b.hash = up.hash JOIN b p ON p.hash = b.parent_hash)
SELECT b.hash, b.number, down.depth, b.hash IN (SELECT hash FROM up) AS canonical FROM b LEFT JOIN down ON down.hash = b.hash
