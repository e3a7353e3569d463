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
)
SELECT month, count(*) AS n_bars, count(ret) AS n_returns,
       CASE WHEN count(ret) > 0 THEN avg(ret) END AS mean_ret,
       CASE WHEN count(ret) > 0 THEN quantile_cont(ret, 0.5) END AS median_ret,
       CASE WHEN count(ret) > 0 THEN count(*) FILTER (WHERE ret > 0) / count(ret) END AS up_share
FROM r GROUP BY month
