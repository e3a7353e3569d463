WITH s AS (
  SELECT *,
    CASE WHEN series = 'monthly' THEN 'Monthly Time Series' ELSE 'Weekly Time Series' END AS member_name
  FROM api_payloads
),
p AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_json
  FROM s
),
m AS (
  SELECT *, CASE WHEN status = 200 AND is_json THEN json_extract(body, '$."' || member_name || '"') END AS member FROM p
),
scr AS (
  SELECT *,
    CASE WHEN status IS NULL THEN 'transport_error'
         WHEN status <> 200 THEN 'http_error'
         WHEN NOT is_json THEN 'malformed_json'
         WHEN member IS NULL THEN 'missing_series'
         WHEN json_type(member) <> 'OBJECT' THEN 'missing_series'
         WHEN len(json_keys(member)) = 0 THEN 'empty_series'
    END AS reason
  FROM m
),
active AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol, lower(series) AS series FROM watchlist
  WHERE removed_at IS NULL AND symbol IS NOT NULL AND trim(symbol) <> ''
),
req AS (
  SELECT upper(trim(symbol)) AS symbol, lower(series) AS series, count(*) AS requests,
         count(*) FILTER (WHERE reason IS NULL) AS kept,
         max(run_id) FILTER (WHERE reason IS NULL) AS last_kept_run
  FROM scr GROUP BY 1, 2
)
SELECT a.symbol, a.series, coalesce(q.requests, 0) AS requests, coalesce(q.kept, 0) AS kept, q.last_kept_run
FROM active a LEFT JOIN req q ON a.symbol = q.symbol AND a.series = q.series
