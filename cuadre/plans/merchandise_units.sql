-- Units per store and business day under the exact and the contains rules.
WITH l AS (
    SELECT *, coalesce(categ_name IN ('Cupones', 'PROMOCION', 'TARJETAS DE REGALO', 'Bolsas'), false) AS x_exact,
           coalesce(contains(categ_name, 'Cupones') OR contains(categ_name, 'PROMOCION')
                    OR contains(categ_name, 'TARJETAS DE REGALO') OR contains(categ_name, 'Bolsas')
                    OR contains(categ_name, 'Servicios'), false) AS x_contains
    FROM ({pos_sales_lines})
)
SELECT market, store_id, line_business_date AS business_date,
       CAST(sum(qty) AS DECIMAL(18,3)) AS units_all,
       CAST(coalesce(sum(qty) FILTER (WHERE NOT x_exact), 0) AS DECIMAL(18,3)) AS units_exact,
       CAST(coalesce(sum(qty) FILTER (WHERE NOT x_contains), 0) AS DECIMAL(18,3)) AS units_contains,
       CAST(coalesce(sum(price_subtotal) FILTER (WHERE x_exact), 0) AS DECIMAL(18,2)) AS nonmerch_sales
FROM l GROUP BY ALL
