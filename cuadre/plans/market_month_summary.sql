-- Monthly local and USD sales of every market in 2024 against the same month of 2023.
WITH d AS (
    SELECT market, currency, business_date, sum(sales) AS sales
    FROM ({daily_sales_all_markets}) GROUP BY ALL
), best AS ({fx_daily_rates}),
u AS (
    SELECT d.*, CASE WHEN d.currency = 'USD' THEN d.sales
                     ELSE CAST(round(d.sales / CAST(b.units_per_usd AS DECIMAL(24,10)), 2) AS DECIMAL(18,2)) END AS usd
    FROM d ASOF LEFT JOIN best b ON b.currency = d.currency AND d.business_date >= b.rate_date
), m AS (
    SELECT market, CAST(date_trunc('month', business_date) AS DATE) AS month, sum(sales) AS local,
           coalesce(sum(usd), 0) AS usd, count(*) FILTER (WHERE usd IS NULL) AS missing
    FROM u GROUP BY ALL
), b AS (
    SELECT market, month, local AS sales_local, usd AS sales_usd, 0 AS sales_local_ly, 0 AS sales_usd_ly,
           missing AS missing_days
    FROM m WHERE year(month) = 2024
    UNION ALL
    SELECT market, CAST(month + INTERVAL 1 YEAR AS DATE), 0, 0, local, usd, 0 FROM m WHERE year(month) = 2023
), g AS (
    SELECT market, month, CAST(sum(sales_local) AS DECIMAL(18,2)) AS sales_local,
           CAST(sum(sales_usd) AS DECIMAL(18,2)) AS sales_usd,
           CAST(sum(sales_local_ly) AS DECIMAL(18,2)) AS sales_local_ly,
           CAST(sum(sales_usd_ly) AS DECIMAL(18,2)) AS sales_usd_ly,
           CAST(sum(missing_days) AS INTEGER) AS missing_days
    FROM b GROUP BY ALL
)
SELECT market, month, sales_local, sales_usd, sales_local_ly, sales_usd_ly,
       CAST(CASE WHEN (sales_usd_ly) = 0 THEN 100 WHEN (sales_usd) = 0 THEN -100 ELSE (sign((sales_usd) - (sales_usd_ly)) * sign(sales_usd_ly) * CAST((CAST(abs((sales_usd) - (sales_usd_ly)) * 100 AS HUGEINT) * 20000 + CAST(abs(sales_usd_ly) * 100 AS HUGEINT)) // (2 * CAST(abs(sales_usd_ly) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS growth_usd, missing_days
FROM g
