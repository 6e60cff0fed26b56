-- Mean of the stores' growth beside the growth of summed sales, per market and month.
WITH g AS ({growth_by_policy}),
s AS (
    SELECT market, month, count(*) AS stores, sum(coalesce(closed_0, 0)) AS gsum,
           CAST(sum(cur) AS DECIMAL(18,2)) AS cur, CAST(sum(prior) AS DECIMAL(18,2)) AS prior
    FROM g GROUP BY ALL
)
SELECT market, month, stores,
       CAST(sign(gsum) * CAST((CAST(abs(gsum) * 100 AS HUGEINT) * 2 + stores) // (2 * stores) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(18,2)) AS mean_growth,
       CAST(CASE WHEN (prior) = 0 THEN 100 WHEN (cur) = 0 THEN 0 ELSE (sign((cur) - (prior)) * sign(prior) * CAST((CAST(abs((cur) - (prior)) * 100 AS HUGEINT) * 20000 + CAST(abs(prior) * 100 AS HUGEINT)) // (2 * CAST(abs(prior) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01) END AS DECIMAL(18,2)) AS sum_growth
FROM s
