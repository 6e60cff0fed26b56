-- Reports whose tickets or order lines were written after 07:00 of the run date.
WITH due AS (
    SELECT DISTINCT run_date, report, market, day, month_first, run_date + INTERVAL 7 HOUR AS sent
    FROM (
{report_calendar}
) WHERE market IN ('BO', 'GT', 'HN', 'MX', 'SV')
), written AS (
    SELECT id AS line_id, max(create_date) AS line_written FROM pos_order_line GROUP BY id
), header AS (
    SELECT id AS order_id, max(write_date) AS header_written FROM pos_order GROUP BY id
), sold AS (
    SELECT s.*, line_written, header_written,
           CASE WHEN market IN ('GT', 'HN') THEN header_business_date ELSE line_business_date END AS d
    FROM (
{pos_sales_lines}
) s JOIN written USING (line_id) JOIN header USING (order_id)
), ticket AS (
    SELECT run_date, report, due.market, sent, order_id, sum(price_subtotal) AS sales,
           greatest(max(line_written), max(header_written)) AS changed
    FROM due JOIN sold ON sold.market = due.market AND d BETWEEN month_first AND day
    GROUP BY ALL HAVING changed > sent
), ordered AS (
    SELECT run_date, report, market, l.create_date AS changed
    FROM due JOIN (
{order_lines_local}
) o ON business_date BETWEEN month_first AND day AND o.state IN ('sale', 'done')
    JOIN sale_order_line l ON l.id = o.line_id
    WHERE report = 'report_gt' AND l.create_date > sent
)
SELECT run_date, report, market, sum(t)::BIGINT AS tickets, sum(sales)::DECIMAL(18,2) AS ticket_sales,
       sum(o)::BIGINT AS order_lines, max(changed) AS last_change
FROM (SELECT run_date, report, market, 1 AS t, sales, 0 AS o, changed FROM ticket
      UNION ALL SELECT run_date, report, market, 0, 0, 1, changed FROM ordered)
GROUP BY ALL
