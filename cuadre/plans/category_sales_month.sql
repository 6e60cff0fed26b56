-- Monthly invoiced POS sales and units per market and category, with shares.
WITH g AS (
    SELECT market, CAST(date_trunc('month', line_business_date) AS DATE) AS month, categ_name,
           CAST(sum(price_subtotal) AS DECIMAL(18,2)) AS sales, CAST(sum(qty) AS DECIMAL(18,3)) AS units,
           count(*) AS lines
    FROM ({pos_sales_lines}) WHERE state = 'invoiced' GROUP BY ALL
)
SELECT market, month, categ_name, sales, units, lines,
       CASE WHEN sum(sales) OVER w = 0 THEN NULL
            ELSE CAST(sales AS DOUBLE) / CAST(sum(sales) OVER w AS DOUBLE) END AS share
FROM g WINDOW w AS (PARTITION BY market, month)
