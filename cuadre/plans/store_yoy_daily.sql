-- Store business-day sales of 2024 beside the same calendar date a year earlier.
WITH d AS (
    SELECT market, store_id, line_business_date AS d, sum(price_subtotal) AS sales
    FROM ({pos_sales_lines}) WHERE state = 'invoiced' GROUP BY ALL
), cand AS (
    SELECT market, store_id, d AS e, sales, CAST(d + INTERVAL 1 YEAR AS DATE) AS t FROM d WHERE year(d) = 2023
    UNION ALL
    SELECT market, store_id, d, sales, CAST(d + INTERVAL 1 YEAR AS DATE) + 1 FROM d WHERE year(d) = 2023
), b AS (
    SELECT market, store_id, d, sales, 0 AS sales_ly FROM d WHERE year(d) = 2024
    UNION ALL
    SELECT market, store_id, t, 0, sales FROM cand WHERE CAST(t - INTERVAL 1 YEAR AS DATE) = e
), g AS (
    SELECT market, store_id, d, CAST(sum(sales) AS DECIMAL(18,2)) AS sales, CAST(sum(sales_ly) AS DECIMAL(18,2)) AS sales_ly
    FROM b GROUP BY ALL
)
SELECT market, store_id, d AS business_date, CAST(d - INTERVAL 1 YEAR AS DATE) AS ly_date, sales, sales_ly,
       CAST(CASE WHEN (sales_ly) = 0 THEN 100 WHEN (sales) = 0 THEN -100 ELSE (sign((sales) - (sales_ly)) * sign(sales_ly) * CAST((CAST(abs((sales) - (sales_ly)) * 100 AS HUGEINT) * 20000 + CAST(abs(sales_ly) * 100 AS HUGEINT)) // (2 * CAST(abs(sales_ly) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS growth
FROM g
