-- The ten products with the most merchandise revenue per market and month.
WITH g AS (
    SELECT market, CAST(date_trunc('month', line_business_date) AS DATE) AS month, product_id,
           CAST(sum(price_subtotal) AS DECIMAL(18,2)) AS sales, CAST(sum(qty) AS DECIMAL(18,3)) AS units
    FROM ({pos_sales_lines})
    WHERE state = 'invoiced' AND product_id IS NOT NULL
      AND NOT coalesce(categ_name IN ('Cupones', 'PROMOCION', 'TARJETAS DE REGALO', 'Bolsas'), false)
    GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY market, month ORDER BY sales DESC, product_id) AS rank FROM g
)
SELECT r.market, r.month, CAST(r.rank AS INTEGER) AS rank, r.product_id, p.name, r.sales, r.units
FROM r LEFT JOIN product p ON p.id = r.product_id WHERE r.rank <= 10
