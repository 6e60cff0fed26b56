-- Latest rate of each currency dated on or before each calendar date.
WITH r AS ({fx_spot_rates}),
best AS (
    SELECT currency, rate_date, units_per_usd FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, rate_date
                                     ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
        FROM r) WHERE rn = 1
), grid AS (
    SELECT c.currency, CAST(d.as_of AS DATE) AS as_of
    FROM (SELECT DISTINCT currency FROM r) c,
         (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS as_of) d
)
SELECT g.currency, g.as_of, b.rate_date, b.units_per_usd,
       CAST(round(1 / CAST(b.units_per_usd AS DECIMAL(24,10)), 4) AS DECIMAL(18,4)) AS usd_per_unit
FROM grid g ASOF LEFT JOIN best b ON b.currency = g.currency AND g.as_of >= b.rate_date
