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
g AS (
  SELECT symbol, CAST(prev_month || '-01' AS DATE) AS p, CAST(month || '-01' AS DATE) AS c
  FROM r WHERE prev_month IS NOT NULL
    AND datediff('month', CAST(prev_month || '-01' AS DATE), CAST(month || '-01' AS DATE)) > 1
)
SELECT symbol, strftime(m, '%Y-%m') AS month, strftime(p + INTERVAL 1 MONTH, '%Y-%m') AS gap_start,
       CAST(datediff('month', p, c) - 1 AS INTEGER) AS gap_length
FROM g, unnest(generate_series(p + INTERVAL 1 MONTH, c - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS t(m)
