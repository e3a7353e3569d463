WITH n AS (
  SELECT run_id, source_file, symbol, week_from, open, close,
         CASE WHEN regexp_full_match(trim(open), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(open) AS DOUBLE)) THEN TRY_CAST(trim(open) AS DOUBLE) END AS o,
         CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(close) AS DOUBLE)) THEN TRY_CAST(trim(close) AS DOUBLE) END AS c
  FROM bar_landing
)
SELECT run_id, source_file, symbol, week_from, open, close,
       CASE WHEN abs((o + c) / 2) < 1e14 THEN TRY_CAST(CAST((o + c) / 2 AS VARCHAR) AS DECIMAL(18,4)) END AS avg
FROM n
