-- Month-to-date store sales on each 2024 business day with sales, beside last year's.
WITH d AS (
    SELECT market, store_id, line_business_date AS d, sum(price_subtotal) AS sales
    FROM ({pos_sales_lines}) WHERE state = 'invoiced' GROUP BY ALL
), q AS (
    SELECT market, store_id, d, CAST(d - INTERVAL 1 YEAR AS DATE) AS ly FROM d WHERE year(d) = 2024
), g AS (
    SELECT q.market, q.store_id, q.d, q.ly,
           CAST((SELECT sum(x.sales) FROM d x WHERE x.store_id = q.store_id
                  AND x.d BETWEEN CAST(date_trunc('month', q.d) AS DATE) AND q.d) AS DECIMAL(18,2)) AS mtd,
           CAST(coalesce((SELECT sum(x.sales) FROM d x WHERE x.store_id = q.store_id
                  AND x.d BETWEEN CAST(date_trunc('month', q.ly) AS DATE) AND q.ly), 0) AS DECIMAL(18,2)) AS mtd_ly
    FROM q
)
SELECT market, store_id, d AS business_date, ly AS ly_date, mtd, mtd_ly,
       CAST(CASE WHEN (mtd_ly) = 0 THEN 100 WHEN (mtd) = 0 THEN -100 ELSE (sign((mtd) - (mtd_ly)) * sign(mtd_ly) * CAST((CAST(abs((mtd) - (mtd_ly)) * 100 AS HUGEINT) * 20000 + CAST(abs(mtd_ly) * 100 AS HUGEINT)) // (2 * CAST(abs(mtd_ly) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS growth
FROM g
