-- Journal-driven revenue: manual entries plus the document lines reached from
-- invoice and credit-note entries, net of the evenly spread header discount.
-- Amounts are carried as integers in units of 1e-10 so the final rounding is exact.
WITH l AS (
    SELECT DISTINCT ON (market, obj_type, doc_entry, vis_order) * FROM ledger_line
), pos AS (
    SELECT market, obj_type, doc_entry, max(vis_order) + 1 AS positions, max(disc_sum) AS dsum
    FROM l GROUP BY ALL
), acc AS ({revenue_accounts}),
j AS (
    SELECT DISTINCT ON (market, trans_id, line_id) j.*
    FROM journal_line j JOIN acc ON acc.market = j.market AND acc.account = j.account
), post AS (
    SELECT DISTINCT ON (market, trans_id, account) * FROM j
    WHERE trans_type IN ('13', '14') ORDER BY market, trans_id, account, line_id
), rows AS (
    SELECT market, ref_date, profit_code AS unit, trans_type,
           CAST((credit - debit) * 10000000000 AS HUGEINT) AS amount_e10, CAST(0 AS DECIMAL(18,3)) AS units
    FROM j WHERE trans_type = '30'
    UNION ALL
    SELECT p.market, p.ref_date, p.profit_code, p.trans_type,
           CASE WHEN p.trans_type = '14' THEN -1 ELSE 1 END *
           (CAST(l.line_total * 10000000000 AS HUGEINT)
            - CASE WHEN d.dsum = 0 THEN 0
                   ELSE (CAST(d.dsum * 10000000000 AS HUGEINT) * 2 + d.positions) // (2 * d.positions) END),
           CASE WHEN p.trans_type = '14' THEN -1 ELSE 1 END * l.quantity
    FROM post p
    JOIN l ON l.market = p.market AND l.obj_type = p.trans_type AND l.doc_entry = p.base_ref
          AND l.acct_code = p.account
    JOIN pos d ON d.market = l.market AND d.obj_type = l.obj_type AND d.doc_entry = l.doc_entry
)
SELECT market, ref_date, unit, trans_type,
       CAST(round(CAST(sum(amount_e10) AS DECIMAL(38,0)) * 0.0000000001, 2) AS DECIMAL(18,2)) AS amount,
       CAST(sum(units) AS DECIMAL(18,3)) AS units
FROM rows GROUP BY market, ref_date, unit, trans_type
