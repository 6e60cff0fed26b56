-- Guatemala report: invoiced POS by seller label plus confirmed orders by business unit, against last year.
WITH pos AS (
    SELECT CASE WHEN coalesce(contains(u.name_large, 'Canal Moderno'), false) THEN 'channel' ELSE 'stores' END AS section, CASE WHEN coalesce(contains(u.name_large, 'Canal Moderno'), false) THEN 'CANAL MODERNO' ELSE upper(u.name_large) END AS store, l.order_id, l.header_business_date AS d,
           l.price_subtotal, CASE WHEN l.categ_name IN ('Cupones', 'PROMOCION', 'TARJETAS DE REGALO', 'Bolsas') THEN 0 ELSE l.qty END AS u
    FROM ({pos_sales_lines}) l LEFT JOIN app_user u ON u.id = l.seller_id
    WHERE l.market = 'GT' AND l.state = 'invoiced'
), ord AS (
    SELECT CASE WHEN coalesce(contains(business_unit, 'Canal Moderno'), false) THEN 'channel' ELSE 'stores' END AS section, CASE WHEN coalesce(contains(business_unit, 'Canal Moderno'), false) THEN 'CANAL MODERNO' ELSE upper(business_unit) END AS store, business_date AS d,
           coalesce(amount_local, 0) AS sales, units_merch AS units
    FROM ({order_lines_local}) WHERE state IN ('sale', 'done')
), f AS (
    SELECT d FROM pos UNION ALL SELECT d FROM ord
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
), legs AS (
    SELECT p.run_date, p.period, false AS ly, t.section, t.store, sum(t.price_subtotal) AS sales,
           round(sum(t.u), 2) AS units
    FROM p JOIN pos t ON t.d BETWEEN p.lo AND p.hi GROUP BY p.run_date, p.period, t.section, t.store, t.order_id
    UNION ALL
    SELECT p.run_date, p.period, true, t.section, t.store, sum(t.price_subtotal), round(sum(t.u), 2)
    FROM p JOIN pos t ON t.d BETWEEN p.lo_ly AND p.hi_ly GROUP BY p.run_date, p.period, t.section, t.store, t.order_id
    UNION ALL
    SELECT p.run_date, p.period, false, o.section, o.store, o.sales, o.units
    FROM p JOIN ord o ON o.d BETWEEN p.lo AND p.hi
    UNION ALL
    SELECT p.run_date, p.period, true, o.section, o.store, o.sales, o.units
    FROM p JOIN ord o ON o.d BETWEEN p.lo_ly AND p.hi_ly
), det AS (
    SELECT run_date, period, section, store,
           coalesce(sum(sales) FILTER (WHERE NOT ly), 0) AS sales,
           coalesce(sum(units) FILTER (WHERE NOT ly), 0) AS units,
           coalesce(sum(sales) FILTER (WHERE ly), 0) AS sales_ly,
           coalesce(sum(units) FILTER (WHERE ly), 0) AS units_ly
    FROM legs GROUP BY run_date, period, section, store
), best AS ({fx_daily_rates}
), rate AS (
    SELECT q.run_date, q.period, CAST(round(1 / CAST(b.units_per_usd AS DECIMAL(24,10)), 4) AS DECIMAL(18,4)) AS r
    FROM (SELECT run_date, 'day' AS period, run_date AS as_of FROM runs
          UNION ALL
          SELECT run_date, 'mtd', CAST(date_trunc('month', run_date - 1) + INTERVAL 1 MONTH AS DATE) FROM runs) q
    ASOF LEFT JOIN (SELECT rate_date, units_per_usd FROM best WHERE currency = 'GTQ') b ON q.as_of >= b.rate_date
), detu AS (
    SELECT det.*, CAST(round(sales * rate.r, 2) AS DECIMAL(18,2)) AS sales_usd,
           CAST(round(sales_ly * rate.r, 2) AS DECIMAL(18,2)) AS sales_ly_usd
    FROM det LEFT JOIN rate USING (run_date, period)
), detg AS (
    SELECT *, CAST(CASE WHEN (sales_ly_usd) = 0 THEN 100 WHEN (sales_usd) = 0 THEN 0 ELSE (sign((sales_usd) - (sales_ly_usd)) * sign(sales_ly_usd) * CAST((CAST(abs((sales_usd) - (sales_ly_usd)) * 100 AS HUGEINT) * 20000 + CAST(abs(sales_ly_usd) * 100 AS HUGEINT)) // (2 * CAST(abs(sales_ly_usd) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS sales_growth,
           CAST(CASE WHEN (units_ly) = 0 THEN 100 WHEN (units) = 0 THEN 0 ELSE (sign((units) - (units_ly)) * sign(units_ly) * CAST((CAST(abs((units) - (units_ly)) * 1000 AS HUGEINT) * 20000 + CAST(abs(units_ly) * 1000 AS HUGEINT)) // (2 * CAST(abs(units_ly) * 1000 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS units_growth
    FROM detu
), rows AS (
    SELECT run_date, period, section, 'detail' AS row_type,
           row_number() OVER (PARTITION BY run_date, period, section ORDER BY sales DESC, store ASC NULLS LAST) AS row_no,
           store, sales, units, sales_ly, units_ly, sales_usd, sales_ly_usd, sales_growth, units_growth
    FROM detg
    UNION ALL
    SELECT run_date, period, section, 'subtotal', NULL, NULL, sum(sales), sum(units), sum(sales_ly),
           sum(units_ly), sum(sales_usd), sum(sales_ly_usd), NULL, NULL
    FROM detg GROUP BY run_date, period, section
    UNION ALL
    SELECT p.run_date, p.period, 'all', 'total', NULL, NULL, coalesce(sum(d.sales), 0), coalesce(sum(d.units), 0),
           coalesce(sum(d.sales_ly), 0), coalesce(sum(d.units_ly), 0),
           CASE WHEN r.r IS NULL THEN NULL ELSE coalesce(sum(d.sales_usd), 0) END,
           CASE WHEN r.r IS NULL THEN NULL ELSE coalesce(sum(d.sales_ly_usd), 0) END, NULL, NULL
    FROM p JOIN rate r ON r.run_date = p.run_date AND r.period = p.period
    LEFT JOIN detg d ON d.run_date = p.run_date AND d.period = p.period
    GROUP BY p.run_date, p.period, r.r
), final AS (
    SELECT run_date, period, section, row_type, row_no, store, sales, units, sales_ly, units_ly, sales_usd,
           sales_ly_usd,
           CASE WHEN row_type = 'detail' THEN sales_growth ELSE CAST(CASE WHEN (sales_ly_usd) = 0 THEN round((sales_usd) * 100, 2) WHEN (sales_usd) = 0 THEN 0 ELSE (sign((sales_usd) - (sales_ly_usd)) * sign(sales_ly_usd) * CAST((CAST(abs((sales_usd) - (sales_ly_usd)) * 100 AS HUGEINT) * 20000 + CAST(abs(sales_ly_usd) * 100 AS HUGEINT)) // (2 * CAST(abs(sales_ly_usd) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) END AS sales_growth,
           CASE WHEN row_type = 'detail' THEN units_growth ELSE CAST(CASE WHEN (units_ly) = 0 THEN round((units) * 100, 2) WHEN (units) = 0 THEN 0 ELSE (sign((units) - (units_ly)) * sign(units_ly) * CAST((CAST(abs((units) - (units_ly)) * 1000 AS HUGEINT) * 20000 + CAST(abs(units_ly) * 1000 AS HUGEINT)) // (2 * CAST(abs(units_ly) * 1000 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) END AS units_growth
    FROM rows
)
SELECT 'GT' AS market, run_date, period, section, row_type, CAST(row_no AS INTEGER) AS row_no, store,
       CAST(sales AS DECIMAL(18,2)) AS sales, CAST(units AS DECIMAL(18,2)) AS units,
       CAST(sales_ly AS DECIMAL(18,2)) AS sales_ly, CAST(units_ly AS DECIMAL(18,2)) AS units_ly,
       CAST(sales_usd AS DECIMAL(18,2)) AS sales_usd, CAST(sales_ly_usd AS DECIMAL(18,2)) AS sales_ly_usd,
       CAST(sales_growth AS DECIMAL(18,2)) AS sales_growth, CAST(units_growth AS DECIMAL(18,2)) AS units_growth
FROM final
