-- Monthly store sales and base_100 growth as US and Latin report text.
WITH k AS ({store_month_kpis}),
g AS ({growth_by_policy}),
r AS (
    SELECT k.market, k.store_id, k.month, k.sales, g.base_100
    FROM k LEFT JOIN g ON g.market = k.market AND g.store_id = k.store_id AND g.month = k.month
)
SELECT market, store_id, month, sales, format('{:,.2f}', sales) AS us_2,
       translate(format('{:,.2f}', sales), ',.', '.,') AS latin_2,
       format('{:,.0f}', round(sales, 0)) AS us_0,
       CAST(CAST(coalesce(base_100, 0) AS DECIMAL(18,2)) AS VARCHAR) || '%' AS growth_text
FROM r
