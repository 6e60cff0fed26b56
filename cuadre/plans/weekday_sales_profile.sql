-- Average invoiced sales per store and ISO weekday (exact half-away rounding).
WITH g AS (
    SELECT market, store_id, CAST(isodow(line_business_date) AS INTEGER) AS weekday,
           sum(price_subtotal) AS sales, count(DISTINCT order_id) AS tickets,
           count(DISTINCT line_business_date) AS days
    FROM ({pos_sales_lines}) WHERE state = 'invoiced' GROUP BY ALL
)
SELECT market, store_id, weekday, CAST(sales AS DECIMAL(18,2)) AS sales, tickets, CAST(days AS INTEGER) AS days,
       CAST(sign(sales) * CAST((CAST(abs(sales) * 100 AS HUGEINT) * 2 + days) // (2 * days) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(18,2)) AS avg_daily_sales
FROM g
