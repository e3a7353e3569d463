WITH m AS (
  SELECT symbol, substr(week_from, 1, 7) AS month, week_from FROM bar_history
)
SELECT symbol, month,
       list_sort(list(DISTINCT week_from)) AS labels,
       max(week_from) AS kept_label,
       count(*) FILTER (WHERE week_from <> (SELECT max(week_from) FROM m m2 WHERE m2.symbol = m.symbol AND m2.month = m.month)) AS stale_rows
FROM m
GROUP BY symbol, month
HAVING count(DISTINCT week_from) > 1
