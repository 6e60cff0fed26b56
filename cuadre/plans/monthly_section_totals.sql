-- Store rows of 2024 months in store and channel sections with subtotals and totals.
WITH l AS (
    SELECT market, store_id, CASE WHEN store_kind = 'channel' THEN 'channel' ELSE 'stores' END AS section,
           CAST(date_trunc('month', line_business_date) AS DATE) AS month, order_id, price_subtotal
    FROM ({pos_lines_full}) WHERE state = 'invoiced'
), d AS (
    SELECT market, store_id, section, month, sum(sales) AS sales, sum(sales_ly) AS sales_ly, sum(tickets) AS tickets
    FROM (
        SELECT market, store_id, section, month, sum(price_subtotal) AS sales, 0 AS sales_ly,
               count(DISTINCT order_id) AS tickets
        FROM l WHERE year(month) = 2024 GROUP BY ALL
        UNION ALL
        SELECT market, store_id, section, CAST(month + INTERVAL 1 YEAR AS DATE), 0, sum(price_subtotal), 0
        FROM l WHERE year(month) = 2023 GROUP BY ALL)
    GROUP BY ALL
), r AS (
    SELECT market, month, section, 'detail' AS row_type, store_id, sales, sales_ly, tickets FROM d
    UNION ALL
    SELECT market, month, section, 'subtotal', NULL, sum(sales), sum(sales_ly), sum(tickets) FROM d GROUP BY ALL
    UNION ALL
    SELECT market, month, 'all', 'total', NULL, sum(sales), sum(sales_ly), sum(tickets) FROM d GROUP BY market, month
)
SELECT market, month, section, row_type, store_id, CAST(sales AS DECIMAL(18,2)) AS sales,
       CAST(sales_ly AS DECIMAL(18,2)) AS sales_ly, CAST(tickets AS BIGINT) AS tickets,
       CAST(CASE WHEN tickets = 0 THEN NULL ELSE round(CAST(sales AS DECIMAL(38,2)) / tickets, 0) END AS DECIMAL(18,0)) AS avg_ticket,
       CAST(CASE WHEN (sales_ly) = 0 THEN round((sales) * 100, 2) WHEN (sales) = 0 THEN -100 ELSE (sign((sales) - (sales_ly)) * sign(sales_ly) * CAST((CAST(abs((sales) - (sales_ly)) * 100 AS HUGEINT) * 20000 + CAST(abs(sales_ly) * 100 AS HUGEINT)) // (2 * CAST(abs(sales_ly) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS growth
FROM r
