SELECT pk, count(*) AS copies,
       count(DISTINCT (week_from, open, high, low, close, volume, symbol, avg, pk)) AS versions
FROM bar_history
WHERE pk IS NOT NULL
GROUP BY pk
HAVING count(*) > 1
