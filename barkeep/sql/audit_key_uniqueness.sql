SELECT count(pk) AS n_keys,
       count(DISTINCT pk) AS n_distinct,
       count(*) FILTER (WHERE pk IS NULL) AS n_null,
       count(pk) - count(DISTINCT pk) AS n_duplicates,
       CASE WHEN count(DISTINCT pk) > 0 THEN count(pk) // count(DISTINCT pk) END AS unq
FROM bar_history
