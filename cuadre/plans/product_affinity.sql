-- Pairs of products in one invoiced ticket, beside how often each is bought.
WITH held AS (
    SELECT DISTINCT market, order_id, product_id FROM (
{pos_sales_lines}
)
    WHERE state = 'invoiced' AND product_id IS NOT NULL AND qty > 0
), single AS (
    SELECT market, product_id, count(*) AS tickets FROM held GROUP BY ALL
), n AS (
    SELECT market, count(DISTINCT order_id) AS n FROM held GROUP BY ALL
), both_held AS (
    SELECT a.market, a.product_id AS product_a, b.product_id AS product_b, count(*) AS tickets_both
    FROM held a JOIN held b ON a.market = b.market AND a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT p.market, product_a, product_b, tickets_both, a.tickets AS tickets_a, b.tickets AS tickets_b,
       tickets_both::DOUBLE / a.tickets AS confidence_ab, tickets_both::DOUBLE / b.tickets AS confidence_ba,
       tickets_both::DOUBLE * n / (a.tickets::DOUBLE * b.tickets) AS lift
FROM both_held p
JOIN single a ON a.market = p.market AND a.product_id = product_a
JOIN single b ON b.market = p.market AND b.product_id = product_b
JOIN n ON n.market = p.market
