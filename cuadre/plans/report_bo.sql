-- Bolivia store report: sum of sellers' absolute net totals per upper-cased store, fixed rate.
WITH f AS (
    SELECT upper(store_name) AS store, seller_id, order_id, line_business_date AS d, price_subtotal, qty
    FROM ({pos_sales_lines}) WHERE market = 'BO' AND state = 'invoiced'
), runs AS (
    SELECT CAST(unnest(generate_series(CAST(min(d) + 1 AS TIMESTAMP), CAST(max(d) + 1 AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM f
), p AS (
    SELECT run_date, 'day' AS period, run_date - 1 AS lo, run_date - 1 AS hi FROM runs
    UNION ALL
    SELECT run_date, 'mtd', CAST(date_trunc('month', run_date - 1) AS DATE), run_date - 1 FROM runs
), s AS (
    SELECT p.run_date, p.period, f.store, f.seller_id, sum(f.price_subtotal) AS net, sum(f.qty) AS u,
           count(DISTINCT f.order_id) AS k
    FROM p JOIN f ON f.d BETWEEN p.lo AND p.hi
    GROUP BY ALL
), det0 AS (
    SELECT run_date, period, store, sum(abs(net)) AS sales, sum(abs(u)) AS units, sum(k) AS tickets
    FROM s GROUP BY ALL
), det AS (
    SELECT * FROM det0
), rate AS (
    SELECT run_date, CAST(11.30 AS DECIMAL(24,10)) AS rate FROM runs
), detu AS (
    SELECT det.*, CAST(round(det.sales / rate.rate, 2) AS DECIMAL(18,2)) AS sales_usd
    FROM det LEFT JOIN rate USING (run_date)
), rows AS (
    SELECT run_date, period, 'stores' AS section, 'detail' AS row_type,
           row_number() OVER (PARTITION BY run_date, period ORDER BY store ASC NULLS LAST) AS row_no,
           store, sales, units, tickets, sales_usd
    FROM detu
    UNION ALL
    SELECT p.run_date, p.period, 'all', 'total', NULL, NULL,
           coalesce(sum(d.sales), 0), coalesce(sum(d.units), 0), coalesce(sum(d.tickets), 0),
           CASE WHEN r.rate IS NULL THEN NULL ELSE coalesce(sum(d.sales_usd), 0) END
    FROM p JOIN rate r ON r.run_date = p.run_date
    LEFT JOIN detu d ON d.run_date = p.run_date AND d.period = p.period
    GROUP BY p.run_date, p.period, r.rate
)
SELECT 'BO' AS market, run_date, period, section, row_type, CAST(row_no AS INTEGER) AS row_no, store,
       CAST(sales AS DECIMAL(18,2)) AS sales, CAST(units AS DECIMAL(18,3)) AS units,
       CAST(tickets AS BIGINT) AS tickets,
       CAST(CASE WHEN tickets = 0 THEN 0 ELSE round(CAST(sales AS DECIMAL(38,2)) / tickets, 0) END AS DECIMAL(18,0)) AS avg_ticket,
       sales_usd,
       CAST(CASE WHEN sales_usd IS NULL THEN NULL WHEN tickets = 0 THEN 0
                 ELSE round(sales_usd / tickets, 0) END AS DECIMAL(18,0)) AS avg_ticket_usd
FROM rows
