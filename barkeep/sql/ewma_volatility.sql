WITH RECURSIVE b AS (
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
rr AS (
  SELECT symbol, month, ret, row_number() OVER (PARTITION BY symbol ORDER BY month) AS k FROM r WHERE ret IS NOT NULL
),
rec AS (
  SELECT symbol, month, ret, k, ret * ret AS v FROM rr WHERE k = 1
  UNION ALL
  SELECT rr.symbol, rr.month, rr.ret, rr.k, 0.94 * rec.v + 0.06 * rr.ret * rr.ret
  FROM rec JOIN rr ON rr.symbol = rec.symbol AND rr.k = rec.k + 1
)
SELECT symbol, month, ret, sqrt(v) AS ewma_vol FROM rec
