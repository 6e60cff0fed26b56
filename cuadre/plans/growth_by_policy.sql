-- Monthly store growth of 2024 against 2023 under the four zero policies.
WITH m AS (
    SELECT market, store_id, CAST(date_trunc('month', line_business_date) AS DATE) AS month,
           sum(price_subtotal) AS sales
    FROM ({pos_sales_lines}) WHERE state = 'invoiced' GROUP BY ALL
), b AS (
    SELECT market, store_id, month, sales AS cur, 0 AS prior FROM m WHERE year(month) = 2024
    UNION ALL
    SELECT market, store_id, CAST(month + INTERVAL 1 YEAR AS DATE), 0, sales FROM m WHERE year(month) = 2023
), g AS (
    SELECT market, store_id, month, CAST(sum(cur) AS DECIMAL(18,2)) AS cur, CAST(sum(prior) AS DECIMAL(18,2)) AS prior
    FROM b GROUP BY ALL
)
SELECT market, store_id, month, cur, prior,
       CAST(CASE WHEN (prior) = 0 THEN 100 WHEN (cur) = 0 THEN -100 ELSE (sign((cur) - (prior)) * sign(prior) * CAST((CAST(abs((cur) - (prior)) * 100 AS HUGEINT) * 20000 + CAST(abs(prior) * 100 AS HUGEINT)) // (2 * CAST(abs(prior) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS base_100,
       CAST(CASE WHEN (prior) = 0 THEN 100 WHEN (cur) = 0 THEN 0 ELSE (sign((cur) - (prior)) * sign(prior) * CAST((CAST(abs((cur) - (prior)) * 100 AS HUGEINT) * 20000 + CAST(abs(prior) * 100 AS HUGEINT)) // (2 * CAST(abs(prior) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS closed_0,
       CAST(CASE WHEN (prior) = 0 OR (cur) = 0 THEN 100 ELSE (sign((cur) - (prior)) * sign(prior) * CAST((CAST(abs((cur) - (prior)) * 100 AS HUGEINT) * 20000 + CAST(abs(prior) * 100 AS HUGEINT)) // (2 * CAST(abs(prior) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS either_100,
       CAST(CASE WHEN (prior) = 0 THEN round((cur) * 100, 2) WHEN (cur) = 0 THEN -100 ELSE (sign((cur) - (prior)) * sign(prior) * CAST((CAST(abs((cur) - (prior)) * 100 AS HUGEINT) * 20000 + CAST(abs(prior) * 100 AS HUGEINT)) // (2 * CAST(abs(prior) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS unit_base
FROM g
