WITH k AS (SELECT *, symbol || week_from AS pk FROM bar_landing WHERE symbol || week_from IS NOT NULL),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY pk, run_id
      ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, symbol DESC, week_from DESC) AS rn
    FROM k
  ) WHERE rn = 1
)
SELECT pk, run_id, symbol, week_from, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY pk ORDER BY run_id DESC) AS rk FROM v
) WHERE rk = 1
