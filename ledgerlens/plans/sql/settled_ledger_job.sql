WITH RECURSIVE b AS (SELECT hash, min(number) AS number, min(parent_hash) AS parent_hash FROM blocks GROUP BY hash),
down AS (
  SELECT hash, hash AS root, CAST(0 AS BIGINT) AS depth FROM b WHERE parent_hash IS NULL OR parent_hash NOT IN (SELECT hash FROM b)
  UNION ALL SELECT b.hash, down.root, down.depth + 1 FROM down JOIN b ON b.parent_hash = down.hash),
tips AS (SELECT hash FROM down QUALIFY row_number() OVER (PARTITION BY root ORDER BY depth DESC, hash) = 1),
up AS (SELECT hash FROM tips UNION ALL SELECT b.parent_hash FROM up JOIN b ON b.hash = up.hash JOIN b p ON p.hash = b.parent_hash),
dropped AS (SELECT hash FROM b WHERE hash NOT IN (SELECT hash FROM up)),
bk AS (SELECT timestamp AS ts, hash IN (SELECT hash FROM up) AND row_number() OVER (PARTITION BY hash) = 1 AS kept FROM blocks),
tk AS (SELECT block_timestamp AS ts, orphan = 0 AND row_number() OVER (PARTITION BY hash ORDER BY orphan, block_number DESC, block_hash) = 1 AS kept
  FROM (SELECT *, CAST(block_hash IN (SELECT hash FROM dropped) AS INT) AS orphan FROM transactions)),
r AS (SELECT ts, CAST(kept AS BIGINT) AS bk, CAST(NOT kept AS BIGINT) AS bd, 0 AS tk, 0 AS td FROM bk
  UNION ALL SELECT ts, 0, 0, CAST(kept AS BIGINT), CAST(NOT kept AS BIGINT) FROM tk)
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month, CAST(sum(bk) AS BIGINT) AS blocks_kept, CAST(sum(bd) AS BIGINT) AS blocks_dropped,
  CAST(sum(tk) AS BIGINT) AS tx_kept, CAST(sum(td) AS BIGINT) AS tx_dropped FROM r GROUP BY 1
