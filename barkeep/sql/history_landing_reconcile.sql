WITH k AS (SELECT *, symbol || week_from AS pk FROM bar_landing WHERE symbol || week_from IS NOT NULL),
landed AS (
  SELECT * FROM (
    SELECT pk, close, volume, row_number() OVER (
      PARTITION BY pk
      ORDER BY run_id DESC, landed_at DESC NULLS LAST, source_file DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM k
  ) WHERE rn = 1
),
hist AS (
  SELECT * FROM (
    SELECT pk, symbol, close, volume,
           row_number() OVER (PARTITION BY pk ORDER BY close DESC, open DESC, symbol DESC, volume DESC) AS rn
    FROM bar_history WHERE pk IS NOT NULL
  ) WHERE rn = 1
),
j AS (
  SELECT h.symbol, h.close AS hc, h.volume AS hv, l.volume AS lv,
    CASE WHEN regexp_full_match(trim(l.close), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(l.close) AS DOUBLE)) THEN TRY_CAST(trim(l.close) AS DOUBLE) END AS lc
  FROM hist h JOIN landed l ON h.pk = l.pk
)
SELECT symbol, count(*) AS common_keys,
       count(*) FILTER (WHERE lc IS NULL OR lc <> hc) AS close_mismatch,
       count(*) FILTER (WHERE trim(lv) IS DISTINCT FROM trim(hv)) AS volume_mismatch
FROM j GROUP BY symbol
