WITH valid AS (
  SELECT symbol, week_from, run_id, CAST(try_strptime(week_from, '%Y-%m-%d') AS DATE) AS d
  FROM bar_landing
  WHERE regexp_full_match(week_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(week_from, '%Y-%m-%d') IS NOT NULL
),
lab AS (
  SELECT *, strftime(CASE dayofweek(last_day(d)) WHEN 0 THEN last_day(d) - 2 WHEN 6 THEN last_day(d) - 1
                         ELSE last_day(d) END, '%Y-%m-%d') AS closing
  FROM valid
)
SELECT symbol, week_from, count(DISTINCT run_id) AS runs,
       EXISTS (SELECT 1 FROM lab c WHERE c.symbol = lab.symbol AND c.week_from = lab.closing) AS closed_seen
FROM lab
WHERE week_from <> closing
GROUP BY symbol, week_from, closing
