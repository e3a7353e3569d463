WITH k AS (SELECT *, symbol || week_from AS pk FROM bar_landing WHERE symbol || week_from IS NOT NULL),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY pk, run_id
      ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, symbol DESC, week_from DESC) AS rn
    FROM k
  ) WHERE rn = 1
),
p AS (
  SELECT *, lag(run_id) OVER w AS prev_run_id,
         lag(open) OVER w AS old_open, lag(high) OVER w AS old_high, lag(low) OVER w AS old_low,
         lag(close) OVER w AS old_close, lag(volume) OVER w AS old_volume
  FROM v WINDOW w AS (PARTITION BY pk ORDER BY run_id)
)
SELECT pk, run_id, prev_run_id, old_open, open AS new_open, old_close, close AS new_close, old_volume, volume AS new_volume
FROM p
WHERE prev_run_id IS NOT NULL
  AND (old_open IS DISTINCT FROM open OR old_high IS DISTINCT FROM high OR old_low IS DISTINCT FROM low
       OR old_close IS DISTINCT FROM close OR old_volume IS DISTINCT FROM volume)
