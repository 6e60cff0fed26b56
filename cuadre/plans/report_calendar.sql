-- Reports due on each run date by cadence.
WITH days AS (
    SELECT unnest(generate_series(DATE '2023-01-02', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS run_date
), due AS (
    SELECT run_date, 'daily' AS cadence, unnest(['bo', 'cr', 'gt', 'hn', 'mx', 'pa', 'pe', 'sv', 've']) AS name FROM days
    UNION ALL
    SELECT run_date, 'fri_sun', unnest(['bo', 'cr', 'gt_weekend', 'hn', 'mx_all_units', 'pa', 'pe', 'sv', 've'])
    FROM days WHERE dayname(run_date) IN ('Friday', 'Sunday')
    UNION ALL
    SELECT run_date, 'monday', unnest(['cr', 'hn_monday', 've']) FROM days WHERE dayname(run_date) = 'Monday'
    UNION ALL
    SELECT run_date, 'month_start', unnest(['bo_month', 'cr', 'gt_month', 'hn', 'mx_all_units', 'pa', 'sv', 've'])
    FROM days WHERE day(run_date) = 1
)
SELECT run_date, cadence, 'report_' || name AS report, upper(name[1:2]) AS market, run_date - 1 AS day,
       date_trunc('month', run_date - 1)::DATE AS month_first
FROM due WHERE upper(name[1:2]) IN (SELECT market FROM pos_config)
