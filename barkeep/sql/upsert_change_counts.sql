WITH conformed AS (
  SELECT run_id, week_from, o AS open, high, low, c AS close, volume, symbol,
         CAST(CASE WHEN abs((o + c) / 2) < 1e14 THEN TRY_CAST(CAST((o + c) / 2 AS VARCHAR) AS DECIMAL(18,4)) END AS DOUBLE) AS avg,
         symbol || week_from AS pk
  FROM (
    SELECT *,
           CASE WHEN regexp_full_match(trim(open), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(trim(open) AS DOUBLE)) THEN TRY_CAST(trim(open) AS DOUBLE) END AS o,
           CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(trim(close) AS DOUBLE)) THEN TRY_CAST(trim(close) AS DOUBLE) END AS c
    FROM bar_landing
  )
),
stage AS (SELECT * FROM conformed WHERE run_id = (SELECT max(run_id) FROM bar_landing)),
sk AS (SELECT DISTINCT pk FROM stage WHERE pk IS NOT NULL),
hk AS (SELECT DISTINCT pk FROM bar_history WHERE pk IS NOT NULL),
d AS (
  SELECT count(*) FILTER (WHERE pk IN (SELECT pk FROM sk)) AS deleted,
         count(*) FILTER (WHERE pk IS NULL OR pk NOT IN (SELECT pk FROM sk)) AS kept
  FROM bar_history
)
SELECT d.deleted, d.kept,
       (SELECT count(*) FROM stage) AS inserted,
       (SELECT count(*) FROM sk WHERE pk IN (SELECT pk FROM hk)) AS matched_keys,
       (SELECT count(*) FROM sk WHERE pk NOT IN (SELECT pk FROM hk)) AS new_keys,
       d.kept + (SELECT count(*) FROM stage) AS rows_after
FROM d
