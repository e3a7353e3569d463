SELECT week_from, open, high, low, close, volume, symbol, avg, pk, substr(week_from, 1, 4) AS year
FROM bar_history
