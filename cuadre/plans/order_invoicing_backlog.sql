-- Confirmed Guatemala orders per business unit and month: ordered against invoiced.
WITH l AS (
    SELECT ol.*, s.invoice_status, s.price_subtotal, s.currency_code, o.currency_rate,
           CASE WHEN s.currency_code = 'USD'
                THEN CASE WHEN o.currency_rate IS NULL OR o.currency_rate = 0 THEN NULL
                          ELSE round(s.price_subtotal / o.currency_rate, 2) END
                ELSE s.price_subtotal END AS ordered_local
    FROM ({order_lines_local}) ol
    JOIN sale_order_line s ON s.id = ol.line_id
    JOIN sale_order o ON o.id = ol.order_id
    WHERE ol.state IN ('sale', 'done')
)
SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, business_unit,
       CAST(coalesce(sum(ordered_local), 0) AS DECIMAL(18,2)) AS ordered,
       CAST(coalesce(sum(amount_local), 0) AS DECIMAL(18,2)) AS invoiced,
       CAST(coalesce(sum(ordered_local), 0) - coalesce(sum(amount_local), 0) AS DECIMAL(18,2)) AS open,
       count(*) AS lines, count(*) FILTER (WHERE invoice_status = 'to invoice') AS lines_to_invoice,
       count(*) FILTER (WHERE ordered_local IS NULL) AS lines_no_rate
FROM l GROUP BY ALL
