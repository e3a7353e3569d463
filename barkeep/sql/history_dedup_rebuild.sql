SELECT week_from, open, high, low, close, volume, symbol, avg, pk
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY pk
           ORDER BY close DESC, open DESC, high DESC, low DESC, volume DESC, week_from DESC, symbol DESC, avg DESC) AS rn
  FROM bar_history WHERE pk IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT week_from, open, high, low, close, volume, symbol, avg, pk FROM bar_history WHERE pk IS NULL
