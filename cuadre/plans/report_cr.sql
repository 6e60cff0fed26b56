-- Costa Rica report: net ledger revenue per unit label against last year, spot USD.
WITH f AS (
    SELECT CASE WHEN (r.unit IS NULL OR r.unit = '' OR c.name IS NULL OR trim(c.name) = '' OR r.unit IN ('CM1', 'CM2', 'CM3', 'CM4')) THEN 'channel' ELSE 'stores' END AS section,
           CASE WHEN (r.unit IS NULL OR r.unit = '' OR c.name IS NULL OR trim(c.name) = '' OR r.unit IN ('CM1', 'CM2', 'CM3', 'CM4')) THEN 'CANAL MODERNO' ELSE c.name END AS store,
           r.date AS d, r.amount, r.units
    FROM ({ledger_net_revenue}) r
    LEFT JOIN pos_config c ON c.market = r.market AND c.code = r.unit
    WHERE r.market = 'CR'
), runs AS (
    SELECT CAST(unnest(generate_series(CAST(min(d) + 1 AS TIMESTAMP), CAST(max(d) + 1 AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM f
), p AS (
    SELECT run_date, 'day' AS period, run_date - 1 AS lo, run_date - 1 AS hi,
           CAST(run_date - 1 - INTERVAL 1 YEAR AS DATE) AS lo_ly,
           CAST(run_date - 1 - INTERVAL 1 YEAR AS DATE) AS hi_ly
    FROM runs
    UNION ALL
    SELECT run_date, 'mtd', CAST(date_trunc('month', run_date - 1) AS DATE), run_date - 1,
           CAST(date_trunc('month', CAST(run_date - 1 - INTERVAL 1 YEAR AS DATE)) AS DATE),
           CAST(run_date - 1 - INTERVAL 1 YEAR AS DATE)
    FROM runs
), cur AS (
    SELECT p.run_date, p.period, f.section, f.store, sum(f.amount) AS sales, sum(f.units) AS units
    FROM p JOIN f ON f.d BETWEEN p.lo AND p.hi GROUP BY ALL
), ly AS (
    SELECT p.run_date, p.period, f.section, f.store, sum(f.amount) AS sales, sum(f.units) AS units
    FROM p JOIN f ON f.d BETWEEN p.lo_ly AND p.hi_ly GROUP BY ALL
), det AS (
    SELECT coalesce(c.run_date, l.run_date) AS run_date, coalesce(c.period, l.period) AS period,
           coalesce(c.section, l.section) AS section,
           CASE WHEN c.run_date IS NOT NULL THEN c.store ELSE l.store END AS store,
           coalesce(c.sales, 0) AS sales, coalesce(c.units, 0) AS units,
           coalesce(l.sales, 0) AS sales_ly, coalesce(l.units, 0) AS units_ly,
           c.run_date IS NOT NULL AS has_cur
    FROM cur c FULL OUTER JOIN ly l
      ON c.run_date = l.run_date AND c.period = l.period AND c.section = l.section
     AND c.store IS NOT DISTINCT FROM l.store
), rate AS (
    SELECT runs.run_date, CAST(b.units_per_usd AS DECIMAL(24,10)) AS rate
    FROM runs ASOF LEFT JOIN (SELECT rate_date, units_per_usd FROM ({fx_daily_rates})
                              WHERE currency = 'CRC') b
         ON runs.run_date >= b.rate_date
), detu AS (
    SELECT det.*, CAST(round(sales / rate.rate, 2) AS DECIMAL(18,2)) AS sales_usd,
           CAST(round(sales_ly / rate.rate, 2) AS DECIMAL(18,2)) AS sales_ly_usd,
           CAST(CASE WHEN (sales_ly) = 0 THEN 100 WHEN (sales) = 0 THEN -100 ELSE (sign((sales) - (sales_ly)) * sign(sales_ly) * CAST((CAST(abs((sales) - (sales_ly)) * 100 AS HUGEINT) * 20000 + CAST(abs(sales_ly) * 100 AS HUGEINT)) // (2 * CAST(abs(sales_ly) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS sales_growth,
           CAST(CASE WHEN (units_ly) = 0 THEN 100 WHEN (units) = 0 THEN -100 ELSE (sign((units) - (units_ly)) * sign(units_ly) * CAST((CAST(abs((units) - (units_ly)) * 1000 AS HUGEINT) * 20000 + CAST(abs(units_ly) * 1000 AS HUGEINT)) // (2 * CAST(abs(units_ly) * 1000 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS units_growth
    FROM det LEFT JOIN rate USING (run_date)
), sums AS (
    SELECT run_date, period, section, 'subtotal' AS row_type, sum(sales) AS sales, sum(units) AS units,
           sum(sales_ly) AS sales_ly, sum(units_ly) AS units_ly, sum(sales_usd) AS sales_usd,
           sum(sales_ly_usd) AS sales_ly_usd
    FROM detu GROUP BY ALL
    UNION ALL
    SELECT p.run_date, p.period, 'all', 'total', coalesce(sum(d.sales), 0), coalesce(sum(d.units), 0),
           coalesce(sum(d.sales_ly), 0), coalesce(sum(d.units_ly), 0),
           CASE WHEN r.rate IS NULL THEN NULL ELSE coalesce(sum(d.sales_usd), 0) END,
           CASE WHEN r.rate IS NULL THEN NULL ELSE coalesce(sum(d.sales_ly_usd), 0) END
    FROM p JOIN rate r ON r.run_date = p.run_date
    LEFT JOIN detu d ON d.run_date = p.run_date AND d.period = p.period
    GROUP BY p.run_date, p.period, r.rate
), rows AS (
    SELECT run_date, period, section, 'detail' AS row_type,
           row_number() OVER (PARTITION BY run_date, period, section ORDER BY store ASC NULLS LAST) AS row_no,
           store, sales, units, sales_ly, units_ly, sales_usd, sales_ly_usd, sales_growth, units_growth
    FROM detu
    UNION ALL
    SELECT run_date, period, section, row_type, NULL, NULL, sales, units, sales_ly, units_ly,
           sales_usd, sales_ly_usd,
           CAST(CASE WHEN (sales_ly_usd) = 0 THEN round((sales_usd) * 100, 2) WHEN (sales_usd) = 0 THEN -100 ELSE (sign((sales_usd) - (sales_ly_usd)) * sign(sales_ly_usd) * CAST((CAST(abs((sales_usd) - (sales_ly_usd)) * 100 AS HUGEINT) * 20000 + CAST(abs(sales_ly_usd) * 100 AS HUGEINT)) // (2 * CAST(abs(sales_ly_usd) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)),
           CAST(CASE WHEN (units_ly) = 0 THEN round((units) * 100, 2) WHEN (units) = 0 THEN -100 ELSE (sign((units) - (units_ly)) * sign(units_ly) * CAST((CAST(abs((units) - (units_ly)) * 1000 AS HUGEINT) * 20000 + CAST(abs(units_ly) * 1000 AS HUGEINT)) // (2 * CAST(abs(units_ly) * 1000 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2))
    FROM sums
)
SELECT 'CR' AS market, run_date, period, section, row_type, CAST(row_no AS INTEGER) AS row_no, store,
       CAST(sales AS DECIMAL(18,2)) AS sales, CAST(units AS DECIMAL(18,3)) AS units,
       CAST(sales_ly AS DECIMAL(18,2)) AS sales_ly, CAST(units_ly AS DECIMAL(18,3)) AS units_ly,
       CAST(sales_usd AS DECIMAL(18,2)) AS sales_usd, CAST(sales_ly_usd AS DECIMAL(18,2)) AS sales_ly_usd,
       CAST(sales_growth AS DECIMAL(18,2)) AS sales_growth, CAST(units_growth AS DECIMAL(18,2)) AS units_growth
FROM rows
