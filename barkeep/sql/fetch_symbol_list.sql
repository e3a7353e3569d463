SELECT upper(trim(symbol)) AS symbol, lower(series) AS series, count(*) AS entries,
       list_sort(list(DISTINCT list_name)) AS lists
FROM watchlist
WHERE removed_at IS NULL AND symbol IS NOT NULL AND trim(symbol) <> ''
GROUP BY 1, 2
