SELECT week_from AS label, count(*) AS rows, count(DISTINCT run_id) AS runs
FROM bar_landing
WHERE week_from IS NULL
   OR NOT regexp_full_match(week_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(week_from, '%Y-%m-%d') IS NULL
GROUP BY week_from
