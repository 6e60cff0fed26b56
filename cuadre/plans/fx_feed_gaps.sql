-- Calendar dates without a feed rate for a currency, and the stand-in date.
WITH a AS ({fx_rate_as_of}),
r AS ({fx_spot_rates})
SELECT a.currency, a.as_of AS date, a.rate_date AS fallback_date,
       CAST(a.as_of - a.rate_date AS INTEGER) AS lag_days
FROM a
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.currency = a.currency AND r.rate_date = a.as_of)
