-- Monthly POS returns per store and their share of gross sales.
WITH g AS (
    SELECT market, store_id, CAST(date_trunc('month', line_business_date) AS DATE) AS month,
           count(*) FILTER (WHERE qty < 0) AS return_lines,
           CAST(coalesce(-sum(qty) FILTER (WHERE qty < 0), 0) AS DECIMAL(18,3)) AS return_units,
           CAST(coalesce(-sum(price_subtotal) FILTER (WHERE qty < 0), 0) AS DECIMAL(18,2)) AS return_amount,
           CAST(coalesce(sum(price_subtotal) FILTER (WHERE qty >= 0), 0) AS DECIMAL(18,2)) AS gross_sales
    FROM ({pos_sales_lines}) WHERE state <> 'cancel' GROUP BY ALL
)
SELECT *, CASE WHEN gross_sales = 0 THEN NULL
               ELSE CAST(return_amount AS DOUBLE) / CAST(gross_sales AS DOUBLE) END AS return_rate
FROM g
