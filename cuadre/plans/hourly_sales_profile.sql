-- Share of each POS store's sales by hour of the business day.
WITH g AS (
    SELECT market, store_id, CAST((hour(line_create_date) + 19) % 24 AS INTEGER) AS business_hour,
           CAST(sum(price_subtotal) AS DECIMAL(18,2)) AS sales, count(*) AS lines
    FROM ({pos_lines_full}) GROUP BY ALL
)
SELECT market, store_id, business_hour, sales, lines,
       CASE WHEN sum(sales) OVER w = 0 THEN NULL
            ELSE CAST(sales AS DOUBLE) / CAST(sum(sales) OVER w AS DOUBLE) END AS share
FROM g WINDOW w AS (PARTITION BY market, store_id)
