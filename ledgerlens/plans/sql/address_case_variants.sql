WITH a AS (SELECT translate(to_address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_address, to_address
  FROM transactions WHERE to_address IS NOT NULL)
SELECT lower_address, count(DISTINCT to_address) AS spellings, count(*) AS tx_count FROM a
GROUP BY lower_address HAVING count(DISTINCT to_address) >= 2
