-- Latest usable rate per currency: greatest rate date, then fetch time, then snapshot id.
SELECT currency, rate_date, units_per_usd, snapshot_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY currency
                                 ORDER BY rate_date DESC, fetched_at DESC, snapshot_id DESC) AS rn
    FROM ({fx_spot_rates})) WHERE rn = 1
