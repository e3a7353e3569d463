WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, week_from, run_id
      ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM bar_landing WHERE week_from IS NOT NULL
  ) WHERE rn = 1
),
runs AS (
  SELECT symbol, run_id, lag(run_id) OVER (PARTITION BY symbol ORDER BY run_id) AS prev_run_id
  FROM (SELECT DISTINCT symbol, run_id FROM bar_landing WHERE week_from IS NOT NULL)
),
cur AS (
  SELECT r.symbol, r.run_id, r.prev_run_id, v.week_from, v.open, v.high, v.low, v.close, v.volume
  FROM runs r JOIN v ON v.symbol = r.symbol AND v.run_id = r.run_id
),
prv AS (
  SELECT r.symbol, r.run_id, r.prev_run_id, v.week_from, v.open, v.high, v.low, v.close, v.volume
  FROM runs r JOIN v ON v.symbol = r.symbol AND v.run_id = r.prev_run_id
),
j AS (
  SELECT coalesce(c.symbol, p.symbol) AS symbol, coalesce(c.run_id, p.run_id) AS run_id,
         c.week_from IS NOT NULL AS in_cur, p.week_from IS NOT NULL AS in_prev,
         (c.open IS NOT DISTINCT FROM p.open AND c.high IS NOT DISTINCT FROM p.high AND c.low IS NOT DISTINCT FROM p.low
          AND c.close IS NOT DISTINCT FROM p.close AND c.volume IS NOT DISTINCT FROM p.volume) AS same
  FROM cur c FULL OUTER JOIN prv p ON c.symbol = p.symbol AND c.run_id = p.run_id AND c.week_from = p.week_from
)
SELECT r.symbol, r.run_id, r.prev_run_id,
       count(*) FILTER (WHERE in_cur AND NOT in_prev) AS added,
       count(*) FILTER (WHERE in_prev AND NOT in_cur) AS removed,
       count(*) FILTER (WHERE in_cur AND in_prev AND NOT same) AS changed,
       count(*) FILTER (WHERE in_cur AND in_prev AND same) AS unchanged
FROM runs r LEFT JOIN j ON j.symbol = r.symbol AND j.run_id = r.run_id
GROUP BY r.symbol, r.run_id, r.prev_run_id
