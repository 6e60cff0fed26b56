-- One row per POS ticket with its lines, rounded units, amount and business days.
SELECT order_id, any_value(market) AS market, any_value(store_id) AS store_id, any_value(h_user_id) AS seller_id,
       any_value(state) AS state, count(*) AS lines, CAST(round(sum(qty), 2) AS DECIMAL(18,2)) AS units,
       CAST(sum(price_subtotal) AS DECIMAL(18,2)) AS amount, min(line_business_date) AS first_day,
       max(line_business_date) AS last_day, any_value(header_business_date) AS header_day,
       min(line_business_date) <> max(line_business_date) AS spans_days
FROM ({pos_lines_full}) GROUP BY order_id
