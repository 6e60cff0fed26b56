-- Sellers with at least one POS line in each business month.
WITH g AS (
    SELECT CAST(date_trunc('month', line_business_date) AS DATE) AS month, seller_id,
           count(DISTINCT store_id) AS stores, count(*) AS lines
    FROM ({pos_sales_lines}) GROUP BY ALL
)
SELECT g.month, g.seller_id, u.login, u.market AS user_market, g.stores, g.lines
FROM g LEFT JOIN app_user u ON u.id = g.seller_id
