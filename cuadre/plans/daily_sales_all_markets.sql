-- Daily local-currency sales per market, source and store label.
WITH ch(market, unit) AS (VALUES ('CR', 'CM1'), ('CR', 'CM2'), ('CR', 'CM3'), ('CR', 'CM4'), ('PA', 'PCM'), ('PA', 'PWEB')),
facts AS (
    SELECT market, 'pos' AS source, store_name AS store,
           CASE WHEN market IN ('GT', 'HN') THEN header_business_date ELSE line_business_date END AS business_date,
           price_subtotal AS amount
    FROM ({pos_sales_lines})
    WHERE market IN ('BO', 'GT', 'HN', 'MX', 'SV') AND (market IN ('MX', 'SV') OR state = 'invoiced')
    UNION ALL
    SELECT 'GT', 'order', business_unit, business_date, coalesce(amount_local, 0)
    FROM ({order_lines_local}) WHERE state IN ('sale', 'done')
    UNION ALL
    SELECT r.market, 'ledger',
           CASE WHEN r.unit IS NULL OR r.unit = '' OR c.name IS NULL OR trim(c.name) = ''
                     OR (r.market, r.unit) IN (SELECT (market, unit) FROM ch) THEN 'CANAL MODERNO' ELSE c.name END,
           r.date, r.amount
    FROM ({ledger_net_revenue}) r LEFT JOIN pos_config c ON c.market = r.market AND c.code = r.unit
    WHERE r.market = 'CR'
    UNION ALL
    SELECT r.market, 'journal',
           CASE WHEN r.unit IS NULL OR r.unit = '' OR c.name IS NULL OR trim(c.name) = ''
                     OR (r.market, r.unit) IN (SELECT (market, unit) FROM ch) THEN 'CANAL MODERNO' ELSE c.name END,
           r.ref_date, r.amount
    FROM ({journal_revenue}) r LEFT JOIN pos_config c ON c.market = r.market AND c.code = r.unit
    WHERE r.market = 'PA'
    UNION ALL
    SELECT 'PE', 'flat', store_name, CAST(document_date AS DATE), total_price
    FROM (SELECT DISTINCT ON (number) * FROM flat_invoice)
    UNION ALL
    SELECT 'VE', 'till', c_localidad, CAST(f_fecha AS DATE), total FROM till_txn WHERE c_concepto = 'VEN'
), cur AS (
    SELECT market, any_value(currency) AS currency FROM pos_config GROUP BY market
)
SELECT f.market, f.source, f.store, f.business_date, cur.currency, CAST(sum(f.amount) AS DECIMAL(18,2)) AS sales
FROM facts f LEFT JOIN cur ON cur.market = f.market
GROUP BY f.market, f.source, f.store, f.business_date, cur.currency
