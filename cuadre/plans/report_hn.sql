-- Honduras report per branch of the seller, merchandise units by category words, channel left out.
WITH f AS (
    SELECT 'stores' AS section, CASE WHEN c.name IS NULL THEN NULL ELSE array_to_string(list_transform(
                regexp_extract_all(trim(c.name), '(\p{L}+|\P{L}+)'),
                lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS store, l.order_id, l.header_business_date AS d,
           l.price_subtotal, CASE WHEN coalesce(contains(l.categ_name, 'Cupones') OR contains(l.categ_name, 'PROMOCION') OR contains(l.categ_name, 'TARJETAS DE REGALO') OR contains(l.categ_name, 'Bolsas') OR contains(l.categ_name, 'Servicios'), false) THEN 0 ELSE l.qty END AS u
    FROM ({pos_sales_lines}) l
    JOIN (SELECT DISTINCT id, unnest(branch_ids) AS branch_id FROM app_user) b ON b.id = l.seller_id
    JOIN pos_config c ON c.id = b.branch_id
    WHERE l.market = 'HN' AND l.state = 'invoiced' AND c.kind <> 'channel'
), runs AS (
    SELECT CAST(unnest(generate_series(CAST(min(d) + 1 AS TIMESTAMP), CAST(max(d) + 1 AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM f
), p AS (
    SELECT run_date, 'day' AS period, run_date - 1 AS lo, run_date - 1 AS hi FROM runs
    UNION ALL
    SELECT run_date, 'mtd', CAST(date_trunc('month', run_date - 1) AS DATE), run_date - 1 FROM runs
), t AS (
    SELECT p.run_date, p.period, f.section, f.store, f.order_id,
           sum(f.price_subtotal) AS s, sum(f.u) AS q
    FROM p JOIN f ON f.d BETWEEN p.lo AND p.hi
    GROUP BY ALL
), det AS (
    SELECT run_date, period, section, store, sum(s) AS sales, sum(round(q, 2)) AS units,
           count(*) AS tickets
    FROM t GROUP BY ALL
), rate AS (
    SELECT runs.run_date, CAST(b.units_per_usd AS DECIMAL(24,10)) AS rate
    FROM runs ASOF LEFT JOIN (SELECT rate_date, units_per_usd FROM ({fx_daily_rates})
                              WHERE currency = 'HNL') b
         ON runs.run_date >= b.rate_date
), detu AS (
    SELECT det.*, CAST(round(det.sales / rate.rate, 2) AS DECIMAL(18,2)) AS sales_usd
    FROM det LEFT JOIN rate USING (run_date)
), rows AS (
    SELECT run_date, period, section, 'detail' AS row_type,
           row_number() OVER (PARTITION BY run_date, period, section ORDER BY store ASC NULLS LAST) AS row_no,
           store, sales, units, tickets, sales_usd
    FROM detu
    UNION ALL
    SELECT p.run_date, p.period, 'all', 'total', NULL, NULL,
           coalesce(sum(d.sales), 0), coalesce(sum(d.units), 0), coalesce(sum(d.tickets), 0),
           CASE WHEN r.rate IS NULL THEN NULL ELSE coalesce(sum(d.sales_usd), 0) END
    FROM p JOIN rate r ON r.run_date = p.run_date
    LEFT JOIN detu d ON d.run_date = p.run_date AND d.period = p.period
    GROUP BY p.run_date, p.period, r.rate
)
SELECT 'HN' AS market, run_date, period, section, row_type, CAST(row_no AS INTEGER) AS row_no, store,
       CAST(sales AS DECIMAL(18,2)) AS sales, CAST(units AS DECIMAL(18,2)) AS units,
       CAST(tickets AS BIGINT) AS tickets,
       CAST(round(CAST(sales AS DECIMAL(38,2)) / CASE WHEN tickets = 0 THEN 1 ELSE tickets END, 0) AS DECIMAL(18,0)) AS avg_ticket,
       sales_usd,
       CAST(round(sales_usd / CASE WHEN tickets = 0 THEN 1 ELSE tickets END, 0) AS DECIMAL(18,0)) AS avg_ticket_usd
FROM rows
