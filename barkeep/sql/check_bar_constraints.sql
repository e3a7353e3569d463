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
counts AS (
  SELECT run_id,
    count(*) FILTER (WHERE week_from IS NULL) AS week_from_nn,
    count(*) FILTER (WHERE open IS NULL) AS open_nn,
    count(*) FILTER (WHERE high IS NULL) AS high_nn,
    count(*) FILTER (WHERE low IS NULL) AS low_nn,
    count(*) FILTER (WHERE close IS NULL) AS close_nn,
    count(*) FILTER (WHERE volume IS NULL) AS volume_nn,
    count(*) FILTER (WHERE symbol IS NULL) AS symbol_nn,
    count(*) FILTER (WHERE avg IS NULL) AS avg_nn,
    count(*) FILTER (WHERE length(week_from) > 256) AS week_from_ml,
    count(*) FILTER (WHERE length(high) > 256) AS high_ml,
    count(*) FILTER (WHERE length(low) > 256) AS low_ml,
    count(*) FILTER (WHERE length(volume) > 256) AS volume_ml,
    count(*) FILTER (WHERE length(symbol) > 256) AS symbol_ml,
    count(*) FILTER (WHERE length(pk) > 256) AS pk_ml
  FROM conformed GROUP BY run_id
),
long AS (
  SELECT run_id, 'week_from' AS column_name, 'not_null' AS rule, week_from_nn AS violations FROM counts
  UNION ALL SELECT run_id, 'open', 'not_null', open_nn FROM counts
  UNION ALL SELECT run_id, 'high', 'not_null', high_nn FROM counts
  UNION ALL SELECT run_id, 'low', 'not_null', low_nn FROM counts
  UNION ALL SELECT run_id, 'close', 'not_null', close_nn FROM counts
  UNION ALL SELECT run_id, 'volume', 'not_null', volume_nn FROM counts
  UNION ALL SELECT run_id, 'symbol', 'not_null', symbol_nn FROM counts
  UNION ALL SELECT run_id, 'avg', 'not_null', avg_nn FROM counts
  UNION ALL SELECT run_id, 'week_from', 'max_length_256', week_from_ml FROM counts
  UNION ALL SELECT run_id, 'high', 'max_length_256', high_ml FROM counts
  UNION ALL SELECT run_id, 'low', 'max_length_256', low_ml FROM counts
  UNION ALL SELECT run_id, 'volume', 'max_length_256', volume_ml FROM counts
  UNION ALL SELECT run_id, 'symbol', 'max_length_256', symbol_ml FROM counts
  UNION ALL SELECT run_id, 'pk', 'max_length_256', pk_ml FROM counts
)
SELECT run_id, column_name, rule, violations,
       sum(violations) OVER (PARTITION BY run_id) = 0 AS batch_ok
FROM long
