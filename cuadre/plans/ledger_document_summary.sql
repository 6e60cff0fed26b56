-- One summary row per invoice or credit note.
WITH l AS (
    SELECT DISTINCT ON (market, obj_type, doc_entry, vis_order) * FROM ledger_line
), d AS (
    SELECT market, obj_type, doc_entry, min(doc_date) AS doc_date,
           arg_min_null(ocrcode, vis_order) AS unit, count(*) AS lines, sum(line_total) AS gross,
           sum(line_total - round(line_total - line_total * coalesce(disc_prcnt, 0) * 0.01, 2)) AS pct_discount,
           max(disc_sum) AS disc_sum
    FROM l GROUP BY ALL
)
SELECT market, obj_type, doc_entry,
       CASE obj_type WHEN '13' THEN 'invoice' WHEN '14' THEN 'credit_note' END AS kind,
       doc_date, unit, CAST(lines AS INTEGER) AS lines, CAST(gross AS DECIMAL(18,2)) AS gross,
       CAST(pct_discount AS DECIMAL(18,2)) AS pct_discount, CAST(disc_sum AS DECIMAL(18,2)) AS disc_sum,
       CAST(gross - pct_discount - disc_sum AS DECIMAL(18,2)) AS net
FROM d
