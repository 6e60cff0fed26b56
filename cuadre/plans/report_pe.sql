-- Peru report: flat-invoice sales, units and documents per store spelling and department against last year.
WITH f AS (
    SELECT store_name AS store, store_departament AS department, number AS ticket,
           CAST(document_date AS DATE) AS d, total_price AS amount, total_quantity AS qty,
           CAST(0 AS DECIMAL(18,4)) AS taxed
    FROM (SELECT DISTINCT ON (number) * FROM flat_invoice)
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
    SELECT p.run_date, p.period, f.store, f.department, sum(f.amount) AS sales, sum(f.qty) AS units,
           count(DISTINCT f.ticket) AS tickets, count(*) AS lines, sum(f.taxed) AS taxed
    FROM p JOIN f ON f.d BETWEEN p.lo AND p.hi GROUP BY ALL
), ly AS (
    SELECT p.run_date, p.period, f.store, f.department, sum(f.amount) AS sales, sum(f.qty) AS units,
           count(DISTINCT f.ticket) AS tickets
    FROM p JOIN f ON f.d BETWEEN p.lo_ly AND p.hi_ly GROUP BY ALL
), det AS (
    SELECT coalesce(c.run_date, l.run_date) AS run_date, coalesce(c.period, l.period) AS period,
           CASE WHEN c.run_date IS NOT NULL THEN c.store ELSE l.store END AS store,
           CASE WHEN c.run_date IS NOT NULL THEN c.department ELSE l.department END AS department,
           coalesce(c.sales, 0) AS sales, coalesce(c.units, 0) AS units, coalesce(c.tickets, 0) AS tickets,
           coalesce(l.sales, 0) AS sales_ly, coalesce(l.units, 0) AS units_ly, coalesce(l.tickets, 0) AS tickets_ly,
           c.lines, c.taxed, c.run_date IS NOT NULL AS has_cur
    FROM cur c FULL OUTER JOIN ly l ON c.run_date = l.run_date AND c.period = l.period AND c.store IS NOT DISTINCT FROM l.store AND c.department IS NOT DISTINCT FROM l.department
), rate AS (
    SELECT runs.run_date, CAST(b.units_per_usd AS DECIMAL(24,10)) AS rate
    FROM runs ASOF LEFT JOIN (SELECT rate_date, units_per_usd FROM ({fx_daily_rates})
                              WHERE currency = 'PEN') b
         ON runs.run_date >= b.rate_date
), detu AS (
    SELECT det.*, CAST(round(sales / rate.rate, 2) AS DECIMAL(18,2)) AS sales_usd
    FROM det LEFT JOIN rate USING (run_date) 
), rows AS (
    SELECT run_date, period, 'stores' AS section, 'detail' AS row_type,
           row_number() OVER (PARTITION BY run_date, period ORDER BY store ASC NULLS LAST, department ASC NULLS LAST) AS row_no,
           store, department, sales, units, tickets, sales_ly, units_ly, tickets_ly, sales_usd,
           CASE WHEN tickets = 0 THEN NULL ELSE round(CAST(sales AS DECIMAL(38,2)) / tickets, 0) END AS avg_ticket
    FROM detu
    UNION ALL
    SELECT p.run_date, p.period, 'all', 'total', NULL, NULL, NULL,
           coalesce(sum(d.sales), 0), coalesce(sum(d.units), 0), coalesce(sum(d.tickets), 0),
           coalesce(sum(d.sales_ly), 0), coalesce(sum(d.units_ly), 0), coalesce(sum(d.tickets_ly), 0),
           CASE WHEN r.rate IS NULL THEN NULL ELSE coalesce(sum(d.sales_usd), 0) END,
           CASE WHEN coalesce(sum(d.tickets), 0) = 0 THEN NULL ELSE round(CAST(sum(d.sales) AS DECIMAL(38,2)) / sum(d.tickets), 0) END
    FROM p JOIN rate r ON r.run_date = p.run_date
    LEFT JOIN detu d ON d.run_date = p.run_date AND d.period = p.period
    GROUP BY p.run_date, p.period, r.rate
)
SELECT 'PE' AS market, run_date, period, section, row_type, CAST(row_no AS INTEGER) AS row_no, store, department,
       CAST(sales AS DECIMAL(18,2)) AS sales, CAST(units AS DECIMAL(18,3)) AS units,
       CAST(tickets AS BIGINT) AS tickets, CAST(avg_ticket AS DECIMAL(18,0)) AS avg_ticket,
       CAST(sales_ly AS DECIMAL(18,2)) AS sales_ly, CAST(units_ly AS DECIMAL(18,3)) AS units_ly,
       CAST(tickets_ly AS BIGINT) AS tickets_ly, sales_usd,
       CAST(CASE WHEN (sales_ly) = 0 THEN 100 WHEN (sales) = 0 THEN -100 ELSE (sign((sales) - (sales_ly)) * sign(sales_ly) * CAST((CAST(abs((sales) - (sales_ly)) * 100 AS HUGEINT) * 20000 + CAST(abs(sales_ly) * 100 AS HUGEINT)) // (2 * CAST(abs(sales_ly) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS sales_growth,
       CAST(CASE WHEN (units_ly) = 0 THEN 100 WHEN (units) = 0 THEN -100 ELSE (sign((units) - (units_ly)) * sign(units_ly) * CAST((CAST(abs((units) - (units_ly)) * 1000 AS HUGEINT) * 20000 + CAST(abs(units_ly) * 1000 AS HUGEINT)) // (2 * CAST(abs(units_ly) * 1000 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS units_growth,
       CAST(CASE WHEN (tickets_ly) = 0 THEN 100 WHEN (tickets) = 0 THEN -100 ELSE (sign((tickets) - (tickets_ly)) * sign(tickets_ly) * CAST((CAST(abs((tickets) - (tickets_ly)) * 1 AS HUGEINT) * 20000 + CAST(abs(tickets_ly) * 1 AS HUGEINT)) // (2 * CAST(abs(tickets_ly) * 1 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS tickets_growth
FROM rows
