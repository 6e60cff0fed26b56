-- Guatemala rate per seller and date, with the seller's postings to the customers' account.
WITH p AS (
    SELECT create_uid, date, count(*) AS postings FROM account_move_line WHERE account_id = 23 GROUP BY ALL
), r AS (
    SELECT as_of, usd_per_unit FROM ({fx_rate_as_of}) WHERE currency = 'GTQ'
), d AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS as_of
)
SELECT d.as_of, u.id AS seller_id, coalesce(p.postings, 0) AS postings,
       CASE WHEN p.postings > 0 THEN 'seller' ELSE 'global' END AS source, r.usd_per_unit
FROM (SELECT DISTINCT id FROM app_user WHERE market = 'GT') u CROSS JOIN d
LEFT JOIN p ON p.create_uid = u.id AND p.date = d.as_of
LEFT JOIN r ON r.as_of = d.as_of
