-- Sales, lines and distinct tickets per POS store and line business day.
SELECT market, store_id, line_business_date AS business_date, CAST(sum(price_subtotal) AS DECIMAL(18,2)) AS sales,
       count(*) AS lines, count(DISTINCT order_id) AS tickets
FROM ({pos_sales_lines}) GROUP BY ALL
