-- Once every line file has landed: the per-store business-day POS totals.
SELECT * FROM ({store_business_day_sales})
