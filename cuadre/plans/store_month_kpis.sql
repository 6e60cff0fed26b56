-- Monthly sales, units (per-ticket rounding), tickets and average ticket per POS store.
WITH t AS (
    SELECT market, store_id, CAST(date_trunc('month', line_business_date) AS DATE) AS month, order_id,
           sum(price_subtotal) AS s, round(sum(qty), 2) AS u
    FROM ({pos_sales_lines}) GROUP BY ALL
), g AS (
    SELECT market, store_id, month, CAST(sum(s) AS DECIMAL(18,2)) AS sales,
           CAST(sum(u) AS DECIMAL(18,2)) AS units, count(*) AS tickets
    FROM t GROUP BY ALL
)
SELECT *, CAST(CASE WHEN tickets > 0 THEN round(CAST(sales AS DECIMAL(38,2)) / tickets, 0)
                    WHEN market = 'SV' THEN 0 WHEN market IN ('HN', 'MX') THEN round(sales, 0) END
               AS DECIMAL(18,0)) AS avg_ticket
FROM g
