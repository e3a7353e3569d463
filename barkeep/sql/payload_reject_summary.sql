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
)
SELECT run_id, coalesce(reason, 'kept') AS reason, count(*) AS requests, count(DISTINCT symbol) AS symbols
FROM scr GROUP BY run_id, coalesce(reason, 'kept')
