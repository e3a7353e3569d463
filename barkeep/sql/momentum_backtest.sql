WITH counting AS (
    SELECT symbol, substr(week_from, 1, 7) AS month, close
    FROM bar_history
    QUALIFY row_number() OVER (PARTITION BY symbol, substr(week_from, 1, 7) ORDER BY week_from DESC, close DESC, open DESC) = 1
),
bars AS (
    SELECT symbol, month, close, CAST(month[1:4] AS INT) * 12 + CAST(month[6:7] AS INT) AS number
    FROM counting
    WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND close > 0 AND isfinite(close)
),
scored AS (
    SELECT t.symbol, t.month, b.close / c.close AS signal, t.close / a.close - 1 AS ret
    FROM bars t
    JOIN bars a ON a.symbol = t.symbol AND a.number = t.number - 1
    JOIN bars b ON b.symbol = t.symbol AND b.number = t.number - 2
    JOIN bars c ON c.symbol = t.symbol AND c.number = t.number - 13
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY signal DESC, symbol) AS place, count(*) OVER (PARTITION BY month) AS n FROM scored
),
months AS (
    SELECT month, count(*) AS symbols,
        avg(ret) FILTER (WHERE place <= ceil(n / 10)) AS winners_ret,
        avg(ret) FILTER (WHERE place > n - ceil(n / 10)) AS losers_ret
    FROM ranked GROUP BY month
)
SELECT month, symbols, winners_ret, losers_ret, winners_ret - losers_ret AS spread,
    product(1 + winners_ret - losers_ret) OVER (ORDER BY month) AS growth
FROM months
