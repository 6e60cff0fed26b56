-- Tickets recorded on a later business day than their sale, per store and sale day.
WITH t AS (
    SELECT order_id, any_value(market) AS market, any_value(store_id) AS store_id,
           any_value(header_business_date) AS record_day,
           CAST(any_value(h_date_order) - INTERVAL 5 HOUR AS DATE) AS sale_day, sum(price_subtotal) AS sales
    FROM ({pos_lines_full}) GROUP BY order_id
)
SELECT market, store_id, sale_day, count(*) AS late_tickets, CAST(sum(sales) AS DECIMAL(18,2)) AS late_sales,
       CAST(max(record_day - sale_day) AS INTEGER) AS max_lag_days, min(record_day) AS first_record_day
FROM t WHERE record_day > sale_day GROUP BY ALL
