SELECT upper(trim(symbol)) AS clean_symbol, list_sort(list(DISTINCT symbol)) AS variants, count(*) AS rows
FROM bar_landing
GROUP BY upper(trim(symbol))
HAVING count(DISTINCT symbol) > 1
