-- Monthly store sales in local currency and in USD converted at each day's rate.
WITH cur AS (SELECT market, any_value(currency) AS currency FROM pos_config GROUP BY market),
daily AS (
    SELECT s.market, c.code AS store, s.business_date, c.currency, s.sales
    FROM ({store_business_day_sales}) s LEFT JOIN pos_config c ON c.id = s.store_id
    UNION ALL
    SELECT 'PE', upper(trim(store_name)), CAST(document_date AS DATE), (SELECT currency FROM cur WHERE market = 'PE'),
           CAST(sum(total_price) AS DECIMAL(18,2))
    FROM (SELECT DISTINCT ON (number) * FROM flat_invoice) GROUP BY 2, 3
    UNION ALL
    SELECT 'VE', trim(c_localidad), CAST(f_fecha AS DATE), (SELECT currency FROM cur WHERE market = 'VE'),
           CAST(sum(total) AS DECIMAL(18,2))
    FROM till_txn WHERE c_concepto = 'VEN' GROUP BY 2, 3
), best AS ({fx_daily_rates}),
u AS (
    SELECT d.*, CASE WHEN d.currency = 'USD' THEN d.sales
                     ELSE CAST(round(d.sales / CAST(b.units_per_usd AS DECIMAL(24,10)), 2) AS DECIMAL(18,2)) END AS usd
    FROM daily d ASOF LEFT JOIN best b ON b.currency = d.currency AND d.business_date >= b.rate_date
)
SELECT market, store, CAST(date_trunc('month', business_date) AS DATE) AS month, currency,
       CAST(sum(sales) AS DECIMAL(18,2)) AS sales_local, CAST(coalesce(sum(usd), 0) AS DECIMAL(18,2)) AS sales_usd,
       CAST(count(*) AS INTEGER) AS days, CAST(count(*) FILTER (WHERE usd IS NULL) AS INTEGER) AS missing_days
FROM u GROUP BY ALL
