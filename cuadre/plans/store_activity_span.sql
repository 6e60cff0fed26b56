-- First and last sales day, active days and recent silence of every store label.
SELECT market, source, store, min(business_date) AS first_date, max(business_date) AS last_date,
       CAST(count(DISTINCT business_date) AS INTEGER) AS active_days,
       CAST(count(DISTINCT business_date) FILTER (WHERE sales <= 0) AS INTEGER) AS nonpositive_days,
       CAST(greatest(DATE '2024-12-31' - max(business_date), 0) AS INTEGER) AS silent_days
FROM ({daily_sales_all_markets}) GROUP BY market, source, store
