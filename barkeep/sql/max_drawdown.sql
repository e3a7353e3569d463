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
d AS (
  SELECT symbol, month, close, max(close) OVER w AS peak,
         CASE WHEN max(close) OVER w <> 0 THEN close / max(close) OVER w - 1 END AS dd
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
t AS (
  SELECT symbol, dd AS max_drawdown, month AS trough_month, peak FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY dd ASC, month ASC) AS rn FROM d WHERE dd IS NOT NULL
  ) WHERE rn = 1
)
SELECT t.symbol, t.max_drawdown,
       (SELECT max(month) FROM d WHERE d.symbol = t.symbol AND d.month <= t.trough_month AND d.close = t.peak) AS peak_month,
       t.trough_month
FROM t
