-- El Salvador store report for every run date whose day has lines: per
-- period, sales, units (per-ticket quantities rounded to 2 dp), distinct
-- tickets and average ticket per store name, plus a total row.
WITH f AS (
    SELECT store_name AS store, order_id, line_business_date AS d, price_subtotal, qty
    FROM ({pos_sales_lines}) WHERE market = 'SV'
), runs AS (
    SELECT CAST(unnest(generate_series(CAST(min(d) + 1 AS TIMESTAMP), CAST(max(d) + 1 AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM f
), p AS (
    SELECT run_date, 'day' AS period, run_date - 1 AS lo, run_date - 1 AS hi FROM runs
    UNION ALL
    SELECT run_date, 'mtd', CAST(date_trunc('month', run_date - 1) AS DATE), run_date - 1 FROM runs
), t AS (
    SELECT p.run_date, p.period, f.store, f.order_id, sum(f.price_subtotal) AS s, sum(f.qty) AS q
    FROM p JOIN f ON f.d BETWEEN p.lo AND p.hi
    GROUP BY ALL
), det AS (
    SELECT run_date, period, store, sum(s) AS sales, sum(round(q, 2)) AS units, count(*) AS tickets
    FROM t GROUP BY ALL
), rows AS (
    SELECT run_date, period, 'stores' AS section, 'detail' AS row_type,
           row_number() OVER (PARTITION BY run_date, period ORDER BY store ASC NULLS LAST) AS row_no,
           store, sales, units, tickets
    FROM det
    UNION ALL
    SELECT p.run_date, p.period, 'all', 'total', NULL, NULL,
           coalesce(sum(det.sales), 0), coalesce(sum(det.units), 0), coalesce(sum(det.tickets), 0)
    FROM p LEFT JOIN det ON det.run_date = p.run_date AND det.period = p.period
    GROUP BY p.run_date, p.period
)
SELECT 'SV' AS market, run_date, period, section, row_type, CAST(row_no AS INTEGER) AS row_no, store,
       CAST(sales AS DECIMAL(18,2)) AS sales, CAST(units AS DECIMAL(18,2)) AS units,
       CAST(tickets AS BIGINT) AS tickets,
       CAST(CASE WHEN tickets = 0 THEN 0 ELSE round(CAST(sales AS DECIMAL(38,2)) / tickets, 0) END
            AS DECIMAL(18,0)) AS avg_ticket
FROM rows
