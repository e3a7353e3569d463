WITH bars AS (
    SELECT symbol, substr(week_from, 1, 7) AS month, close
    FROM bar_history
    QUALIFY row_number() OVER (PARTITION BY symbol, substr(week_from, 1, 7) ORDER BY week_from DESC, close DESC, open DESC) = 1
),
returns AS (
    SELECT symbol, month, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY month), 0) - 1 AS ret FROM bars
),
members AS (
    SELECT DISTINCT list_name, upper(trim(symbol)) AS symbol FROM watchlist WHERE removed_at IS NULL AND trim(symbol) <> ''
),
months AS (
    SELECT list_name, month, count(*) AS members, avg(ret) AS ret
    FROM members JOIN returns USING (symbol) WHERE ret IS NOT NULL GROUP BY list_name, month
)
SELECT *, 100 * product(1 + ret) OVER (PARTITION BY list_name ORDER BY month) AS level FROM months
