WITH valid AS (
  SELECT * FROM bar_landing
  WHERE regexp_full_match(week_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(week_from, '%Y-%m-%d') IS NOT NULL
)
SELECT symbol, week_from, run_id, close, volume FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol
    ORDER BY week_from DESC, run_id DESC, landed_at DESC NULLS LAST, source_file DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM valid
) WHERE rn = 1
