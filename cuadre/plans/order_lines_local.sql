-- Guatemala order lines with USD lines in local currency, by business day.
SELECT l.id AS line_id, l.order_id, o.create_uid AS seller_id, u.business_unit, o.state,
       CAST(o.date_order - INTERVAL 5 HOUR AS DATE) AS business_date, p.categ_name, l.qty_invoiced,
       CAST(CASE WHEN l.currency_code = 'USD'
                 THEN CASE WHEN o.currency_rate IS NULL OR o.currency_rate = 0 THEN NULL
                           ELSE round(l.untaxed_amount_invoiced / o.currency_rate, 2) END
                 ELSE l.untaxed_amount_invoiced END AS DECIMAL(18,2)) AS amount_local,
       CAST(CASE WHEN coalesce(contains(p.categ_name, 'Cupones') OR contains(p.categ_name, 'PROMOCION')
                               OR contains(p.categ_name, 'TARJETAS DE REGALO') OR contains(p.categ_name, 'Bolsas')
                               OR contains(p.categ_name, 'Servicios'), false)
                 THEN 0 ELSE l.qty_invoiced END AS DECIMAL(18,3)) AS units_merch
FROM sale_order_line l
JOIN sale_order o ON o.id = l.order_id
JOIN product p ON p.id = l.product_id
LEFT JOIN app_user u ON u.id = o.create_uid
