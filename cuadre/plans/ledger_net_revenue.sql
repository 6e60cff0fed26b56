-- Net revenue per market, date, unit and source on the revenue accounts.
WITH l AS (
    SELECT DISTINCT ON (market, obj_type, doc_entry, vis_order) * FROM ledger_line
), j AS (
    SELECT DISTINCT ON (market, trans_id, line_id) * FROM journal_line
), acc AS ({revenue_accounts}),
rows AS (
    SELECT l.market, l.doc_date AS date, l.ocrcode AS unit,
           CASE WHEN l.obj_type = '13' THEN 'invoice' ELSE 'credit_note' END AS source,
           CASE WHEN l.obj_type = '14' THEN -1 ELSE 1 END
             * round(l.line_total - l.line_total * coalesce(l.disc_prcnt, 0) * 0.01, 2) AS amount,
           CASE WHEN l.obj_type = '14' THEN -1 ELSE 1 END * l.quantity AS units
    FROM l JOIN acc ON acc.market = l.market AND acc.account = l.acct_code
    WHERE l.obj_type IN ('13', '14')
    UNION ALL
    SELECT j.market, j.ref_date, j.profit_code, 'journal', j.credit - j.debit, 0
    FROM j JOIN acc ON acc.market = j.market AND acc.account = j.account
    WHERE j.trans_type = '30'
)
SELECT market, date, unit, source, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       CAST(sum(units) AS DECIMAL(18,3)) AS units
FROM rows GROUP BY market, date, unit, source
