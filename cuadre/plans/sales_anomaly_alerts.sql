-- Store days far from the median of the same weekday in the eight weeks before.
WITH daily AS (
    SELECT market, source, upper(trim(store)) AS store, business_date, sum(sales) AS sales
    FROM (
{daily_sales_all_markets}
) GROUP BY ALL
), first_day AS (
    SELECT market, source, store, min(business_date) AS first_day FROM daily GROUP BY ALL
), days AS (
    SELECT f.market, f.source, f.store, f.first_day, d::DATE AS d
    FROM first_day f, LATERAL (SELECT unnest(generate_series(f.first_day, DATE '2024-12-31', INTERVAL 1 DAY)) AS d)
), filled AS (
    SELECT x.*, coalesce(s.sales, 0) AS sales FROM days x
    LEFT JOIN daily s ON s.market = x.market AND s.source = x.source AND s.store IS NOT DISTINCT FROM x.store AND s.business_date = x.d
), usual AS (
    SELECT a.market, a.source, a.store, a.d, any_value(a.sales) AS sales, list(b.sales::DECIMAL(38,6)) AS past
    FROM filled a JOIN filled b ON a.market = b.market AND a.source = b.source AND a.store IS NOT DISTINCT FROM b.store
         AND b.d < a.d AND b.d >= a.d - 56 AND date_diff('day', b.d, a.d) % 7 = 0
    WHERE a.d >= a.first_day + 56 GROUP BY a.market, a.source, a.store, a.d
), mid AS (
    SELECT *, list_sort(past)[4] + list_sort(past)[5] AS twice FROM usual
), far AS (
    SELECT *, list_sort(list_transform(past, lambda x: abs(2 * x - twice))) AS away FROM mid
), judged AS (  -- everything in quarters of the amount, so that it stays exact
    SELECT *, away[4] + away[5] AS spread4, abs(4 * sales - 2 * twice) AS away4 FROM far
)
SELECT market, source, store, d AS business_date, sales::DECIMAL(18,2) AS sales,
       (CASE WHEN twice < 0 THEN -1 ELSE 1 END * ((abs(twice) * 100 + 1)::BIGINT // 2) / 100.0)::DECIMAL(18,2) AS expected,
       (((spread4 * 100 + 2)::BIGINT // 4) / 100.0)::DECIMAL(18,2) AS spread,
       CASE WHEN 2 * sales > twice THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE spread4 > 0 AND away4 > 5 * spread4
