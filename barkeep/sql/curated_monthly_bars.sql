WITH rows AS (
    SELECT symbol, week_from, CAST(open AS VARCHAR) AS open, high, low, CAST(close AS VARCHAR) AS close, volume, NULL::BIGINT AS run_id, NULL::TIMESTAMP AS landed_at
    FROM bar_history
    UNION ALL
    SELECT symbol, week_from, open, high, low, close, volume, run_id, landed_at FROM bar_landing
),
texts AS (
    SELECT upper(trim(symbol)) AS symbol, trim(week_from) AS label, run_id, landed_at, trim(volume) AS volume,
        list_transform([open, high, low, close], lambda x: CASE
            WHEN regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE))
            THEN TRY_CAST(trim(x) AS DOUBLE) END) AS p
    FROM rows
),
typed AS (
    SELECT symbol, run_id, landed_at, p[1] AS open, p[2] AS high, p[3] AS low, p[4] AS close,
        CASE WHEN regexp_full_match(label, '[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}') THEN TRY_CAST(replace(label, '/', '-') AS DATE) END AS bar_date,
        CASE WHEN regexp_full_match(volume, '[0-9]+') AND TRY_CAST(volume AS HUGEINT) < 1000000000000000000 THEN TRY_CAST(volume AS BIGINT) END AS volume
    FROM texts
),
ranked AS (
    SELECT *, strftime(bar_date, '%Y-%m') AS month, row_number() OVER (
        PARTITION BY symbol, strftime(bar_date, '%Y-%m')
        ORDER BY bar_date DESC, run_id DESC NULLS LAST, landed_at DESC NULLS LAST, open DESC, high DESC, low DESC, close DESC, volume DESC NULLS LAST) AS place
    FROM typed
    WHERE symbol <> '' AND bar_date IS NOT NULL AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
)
SELECT symbol, month, bar_date, open, high, low, close, volume, run_id FROM ranked WHERE place = 1
