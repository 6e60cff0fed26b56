-- Venezuela daily till ticket per store code: tax-inclusive per row, plain per ticket.
SELECT c_localidad AS store, CAST(f_fecha AS DATE) AS date, count(*) AS rows,
       count(DISTINCT id) AS tickets, CAST(sum(total) AS DECIMAL(18,2)) AS sales,
       CAST(round(sum(total * 1.12) / count(*), 0) AS DECIMAL(18,0)) AS row_ticket,
       CAST(round(sum(total) / count(DISTINCT id), 0) AS DECIMAL(18,0)) AS ticket_avg
FROM till_txn WHERE c_concepto = 'VEN'
GROUP BY c_localidad, CAST(f_fecha AS DATE)
