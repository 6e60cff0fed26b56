-- Monthly store sales as the sum of sellers' absolute net totals, beside the net.
WITH s AS (
    SELECT market, CAST(date_trunc('month', line_business_date) AS DATE) AS month, upper(store_name) AS store,
           seller_id, sum(price_subtotal) AS net
    FROM ({pos_sales_lines}) WHERE state = 'invoiced' GROUP BY ALL
)
SELECT market, month, store, CAST(sum(abs(net)) AS DECIMAL(18,2)) AS abs_sales,
       CAST(sum(net) AS DECIMAL(18,2)) AS net_sales, count(*) AS sellers,
       count(*) FILTER (WHERE net < 0) AS negative_sellers
FROM s GROUP BY ALL
