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
stage AS (SELECT * FROM conformed WHERE run_id = (SELECT max(run_id) FROM bar_landing))
SELECT week_from, open, high, low, close, volume, symbol, avg, pk FROM bar_history
UNION ALL
SELECT week_from, open, high, low, close, volume, symbol, avg, pk FROM stage
