WITH a AS (
  SELECT count(pk) - count(DISTINCT pk) AS n_duplicates,
         CASE WHEN count(DISTINCT pk) > 0 THEN count(pk) // count(DISTINCT pk) END AS unq
  FROM bar_history
)
SELECT unq, n_duplicates,
       CASE WHEN unq IS NULL THEN 'error' WHEN n_duplicates > 0 THEN 'duplicates' ELSE 'ok' END AS status
FROM a
