-- Journal postings of invoices and credit notes against the documents' net lines.
WITH l AS (
    SELECT DISTINCT ON (market, obj_type, doc_entry, vis_order) * FROM ledger_line
), net AS (
    SELECT market, obj_type, doc_entry, acct_code AS account,
           sum(round(line_total - line_total * coalesce(disc_prcnt, 0) * 0.01, 2)) AS doc_net
    FROM l GROUP BY ALL
), j AS (
    SELECT DISTINCT ON (market, trans_id, line_id) market, trans_type AS obj_type, base_ref AS doc_entry,
           account, CASE WHEN trans_type = '13' THEN credit - debit ELSE debit - credit END AS amt
    FROM journal_line WHERE trans_type IN ('13', '14')
), posted AS (
    SELECT market, obj_type, doc_entry, account, sum(amt) AS posted
    FROM j WHERE account <> '1105001' GROUP BY ALL
), both_sides AS (
    SELECT coalesce(n.market, p.market) AS market, coalesce(n.obj_type, p.obj_type) AS obj_type,
           coalesce(n.doc_entry, p.doc_entry) AS doc_entry, coalesce(n.account, p.account) AS account,
           coalesce(n.doc_net, 0) AS doc_net, coalesce(p.posted, 0) AS posted
    FROM net n FULL OUTER JOIN posted p
      ON n.market = p.market AND n.obj_type = p.obj_type AND n.doc_entry = p.doc_entry AND n.account = p.account
)
SELECT b.market, b.obj_type, b.doc_entry, b.account, CAST(b.doc_net AS DECIMAL(18,2)) AS doc_net,
       CAST(b.posted AS DECIMAL(18,2)) AS posted, CAST(b.posted - b.doc_net AS DECIMAL(18,2)) AS diff,
       CASE WHEN NOT EXISTS (SELECT 1 FROM l WHERE l.market = b.market AND l.obj_type = b.obj_type
                                              AND l.doc_entry = b.doc_entry) THEN 'orphan'
            WHEN NOT EXISTS (SELECT 1 FROM j WHERE j.market = b.market AND j.obj_type = b.obj_type
                                              AND j.doc_entry = b.doc_entry) THEN 'unposted'
            WHEN b.posted - b.doc_net = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM both_sides b
