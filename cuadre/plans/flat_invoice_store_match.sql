-- Each Peru store-name spelling matched to a Peru store, ignoring case and outer spaces.
WITH s AS (
    SELECT store_name, upper(trim(store_name)) AS key, count(*) AS rows
    FROM (SELECT DISTINCT ON (number) * FROM flat_invoice) GROUP BY store_name
), c AS (
    SELECT upper(trim(name)) AS key, min(id) AS store_id FROM pos_config WHERE market = 'PE' GROUP BY 1
)
SELECT s.store_name, s.key, c.store_id, s.rows, count(*) OVER (PARTITION BY s.key) AS spellings
FROM s LEFT JOIN c ON c.key = s.key
