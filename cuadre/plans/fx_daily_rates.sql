-- One rate per currency and feed date: the latest fetch of that date.
SELECT currency, rate_date, units_per_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, rate_date
                                 ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
    FROM ({fx_spot_rates})) WHERE rn = 1
