-- Stores of one market whose names are equal once upper-cased.
SELECT market, upper(name) AS upper_name, list_sort(list(id)) AS store_ids, list_sort(list(DISTINCT name)) AS names
FROM pos_config WHERE name IS NOT NULL
GROUP BY market, upper(name) HAVING count(*) >= 2
