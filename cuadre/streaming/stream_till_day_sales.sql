-- Venezuela till sales per store code and day, with the store name.
SELECT t.c_localidad AS store, CAST(t.f_fecha AS DATE) AS date, c.name,
       CAST(sum(t.total) AS DECIMAL(18,2)) AS sales, CAST(sum(t.cantidad) AS DECIMAL(18,3)) AS units,
       count(DISTINCT t.id) AS tickets, count(*) AS rows
FROM till_txn t LEFT JOIN pos_config c ON c.market = 'VE' AND c.code = t.c_localidad
WHERE t.c_concepto = 'VEN'
GROUP BY t.c_localidad, CAST(t.f_fecha AS DATE), c.name
