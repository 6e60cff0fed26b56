-- Stores of each market and month numbered by name and by sales, per section.
WITH k AS ({store_month_kpis}),
r AS (
    SELECT k.market, k.month, k.store_id, CASE WHEN c.kind = 'channel' THEN 'channel' ELSE 'stores' END AS section,
           c.name, k.sales
    FROM k LEFT JOIN pos_config c ON c.id = k.store_id
)
SELECT market, month, store_id, section, name, sales,
       CAST(row_number() OVER (PARTITION BY market, month, section ORDER BY name ASC NULLS LAST, store_id) AS INTEGER) AS row_no_name,
       CAST(row_number() OVER (PARTITION BY market, month, section ORDER BY sales DESC, store_id) AS INTEGER) AS row_no_sales
FROM r
