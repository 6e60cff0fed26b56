-- The five best-selling sellers of each POS store and month.
WITH g AS (
    SELECT market, store_id, CAST(date_trunc('month', line_business_date) AS DATE) AS month, seller_id,
           CAST(sum(price_subtotal) AS DECIMAL(18,2)) AS sales, count(DISTINCT order_id) AS tickets
    FROM ({pos_sales_lines}) WHERE state = 'invoiced' GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, month ORDER BY sales DESC, seller_id) AS rank FROM g
)
SELECT market, store_id, month, CAST(rank AS INTEGER) AS rank, seller_id, sales, tickets FROM r WHERE rank <= 5
