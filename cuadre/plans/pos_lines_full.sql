-- Clean POS lines with the extra line and header fields some jobs need.
WITH line AS (
    SELECT DISTINCT ON (id) * FROM pos_order_line ORDER BY id
), hdr AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (
            PARTITION BY id
            ORDER BY write_date DESC,
                     CASE state WHEN 'draft' THEN 0 WHEN 'paid' THEN 1 WHEN 'done' THEN 2
                                WHEN 'invoiced' THEN 3 WHEN 'cancel' THEN 4 ELSE -1 END DESC) AS rn
        FROM pos_order o) WHERE rn = 1
)
SELECT l.id AS line_id, l.order_id, c.market, c.id AS store_id, c.name AS store_name, c.kind AS store_kind,
       l.create_uid AS seller_id, h.state, l.create_date AS line_create_date,
       CAST(l.create_date - INTERVAL 5 HOUR AS DATE) AS line_business_date,
       CAST(h.create_date - INTERVAL 5 HOUR AS DATE) AS header_business_date,
       h.date_order AS h_date_order, h.user_id AS h_user_id, h.partner_id AS h_partner_id,
       l.product_id, p.categ_name, l.qty, l.price_subtotal
FROM line l
JOIN hdr h ON h.id = l.order_id
LEFT JOIN pos_config c ON c.id = h.config_id
LEFT JOIN product p ON p.id = l.product_id
