SELECT week_from, open, high, low, close, volume, symbol, avg, coalesce(pk, symbol || week_from) AS pk
FROM bar_history
