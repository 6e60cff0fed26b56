-- Monthly invoiced sales per branch and seller; a seller in two branches counts in both.
WITH b AS (
    SELECT DISTINCT id AS seller_id, unnest(branch_ids) AS branch_id FROM app_user
), g AS (
    SELECT CAST(date_trunc('month', l.header_business_date) AS DATE) AS month, b.branch_id, l.seller_id,
           CAST(sum(l.price_subtotal) AS DECIMAL(18,2)) AS sales, count(DISTINCT l.order_id) AS tickets
    FROM ({pos_sales_lines}) l JOIN b ON b.seller_id = l.seller_id
    WHERE l.state = 'invoiced' GROUP BY ALL
)
SELECT g.month, g.branch_id, g.seller_id, c.name AS branch_name, c.kind AS branch_kind, g.sales, g.tickets
FROM g LEFT JOIN pos_config c ON c.id = g.branch_id
