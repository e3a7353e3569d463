WITH b AS (
  SELECT symbol, month, week_from, close, open, high, low, volume, avg FROM (
    SELECT *, substr(week_from, 1, 7) AS month, row_number() OVER (
      PARTITION BY symbol, substr(week_from, 1, 7)
      ORDER BY week_from DESC, close DESC, open DESC, high DESC, low DESC, volume DESC, avg DESC) AS rn
    FROM bar_history
  ) WHERE rn = 1
),
r AS (
  SELECT *, lag(month) OVER w AS prev_month, lag(close) OVER w AS prev_close,
         CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS ret
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY month)
),
y AS (
  SELECT symbol, substr(week_from, 1, 4) AS year, month, open, close,
    CASE WHEN regexp_full_match(trim(high), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(high) AS DOUBLE)) THEN TRY_CAST(trim(high) AS DOUBLE) END AS h,
    CASE WHEN regexp_full_match(trim(low), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(low) AS DOUBLE)) THEN TRY_CAST(trim(low) AS DOUBLE) END AS l,
    CASE WHEN regexp_full_match(trim(volume), '[0-9]+') THEN TRY_CAST(trim(volume) AS DECIMAL(38,0)) END AS v
  FROM b
)
SELECT symbol, year, CAST(count(*) AS INTEGER) AS months, arg_min(open, month) AS open, max(h) AS high, min(l) AS low,
       arg_max(close, month) AS close, CAST(sum(v) AS DECIMAL(38,0)) AS volume
FROM y GROUP BY symbol, year
