WITH n AS (
  SELECT run_id, source_file, symbol, week_from, open, high, low, close, volume,
    CASE WHEN regexp_full_match(trim(open), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(open) AS DOUBLE)) THEN TRY_CAST(trim(open) AS DOUBLE) END AS o,
    CASE WHEN regexp_full_match(trim(high), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(high) AS DOUBLE)) THEN TRY_CAST(trim(high) AS DOUBLE) END AS h,
    CASE WHEN regexp_full_match(trim(low), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(low) AS DOUBLE)) THEN TRY_CAST(trim(low) AS DOUBLE) END AS l,
    CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(close) AS DOUBLE)) THEN TRY_CAST(trim(close) AS DOUBLE) END AS c
  FROM bar_landing
),
r AS (
  SELECT run_id, source_file, symbol, week_from,
    list_filter([
      CASE WHEN volume IS NOT NULL AND NOT regexp_full_match(trim(volume), '[0-9]+') THEN 'bad_volume' END,
      CASE WHEN o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 THEN 'non_positive' END,
      CASE WHEN (open IS NOT NULL AND o IS NULL) OR (high IS NOT NULL AND h IS NULL)
                OR (low IS NOT NULL AND l IS NULL) OR (close IS NOT NULL AND c IS NULL) THEN 'not_numeric' END,
      CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'null_value' END,
      CASE WHEN o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
                AND (l > h OR o < l OR o > h OR c < l OR c > h) THEN 'range' END
    ], lambda x: x IS NOT NULL) AS rules
  FROM n
)
SELECT * FROM r WHERE len(rules) > 0
