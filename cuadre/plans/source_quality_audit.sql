-- Counts of the known defects of every raw source.
SELECT 'pos_order' AS table_name, 'exact_repeats' AS "check",
       (SELECT count(*) FROM pos_order) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_order)) AS failed,
       (SELECT count(*) FROM pos_order) AS total
UNION ALL SELECT 'pos_order_line', 'exact_repeats',
       (SELECT count(*) FROM pos_order_line) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_order_line)),
       (SELECT count(*) FROM pos_order_line)
UNION ALL SELECT 'ledger_line', 'exact_repeats',
       (SELECT count(*) FROM ledger_line) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_line)),
       (SELECT count(*) FROM ledger_line)
UNION ALL SELECT 'flat_invoice', 'exact_repeats',
       (SELECT count(*) FROM flat_invoice) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flat_invoice)),
       (SELECT count(*) FROM flat_invoice)
UNION ALL SELECT 'till_txn', 'exact_repeats',
       (SELECT count(*) FROM till_txn) - (SELECT count(*) FROM (SELECT DISTINCT * FROM till_txn)),
       (SELECT count(*) FROM till_txn)
UNION ALL SELECT 'pos_order', 'id_versions',
       (SELECT count(*) FROM pos_order) - (SELECT count(DISTINCT id) FROM pos_order), (SELECT count(*) FROM pos_order)
UNION ALL SELECT 'pos_order_line', 'orphan_lines',
       (SELECT count(*) FROM pos_order_line l WHERE NOT EXISTS (SELECT 1 FROM pos_order o WHERE o.id = l.order_id)),
       (SELECT count(*) FROM pos_order_line)
UNION ALL SELECT 'sale_order_line', 'orphan_lines',
       (SELECT count(*) FROM sale_order_line l WHERE NOT EXISTS (SELECT 1 FROM sale_order o WHERE o.id = l.order_id)),
       (SELECT count(*) FROM sale_order_line)
UNION ALL SELECT 'pos_order_line', 'null_product',
       (SELECT count(*) FROM pos_order_line WHERE product_id IS NULL), (SELECT count(*) FROM pos_order_line)
UNION ALL SELECT 'pos_order', 'late_sync',
       (SELECT count(DISTINCT id) FROM pos_order WHERE create_date > date_order + INTERVAL 1 DAY),
       (SELECT count(*) FROM pos_order)
UNION ALL SELECT 'ledger_line', 'unknown_unit',
       (SELECT count(*) FROM (SELECT DISTINCT ON (market, obj_type, doc_entry, vis_order) * FROM ledger_line) l
        WHERE l.ocrcode IS NULL OR l.ocrcode = ''
           OR NOT EXISTS (SELECT 1 FROM pos_config c WHERE c.market = l.market AND c.code = l.ocrcode)),
       (SELECT count(*) FROM ledger_line)
UNION ALL SELECT 'till_txn', 'unknown_store',
       (SELECT count(*) FROM till_txn t
        WHERE NOT EXISTS (SELECT 1 FROM pos_config c WHERE c.market = 'VE' AND c.code = t.c_localidad)),
       (SELECT count(*) FROM till_txn)
UNION ALL SELECT 'fx_snapshot', 'bad_payload',
       (SELECT count(*) FROM fx_snapshot) - (SELECT count(DISTINCT snapshot_id) FROM ({fx_spot_rates}))
       - (SELECT count(*) FROM fx_snapshot f
          WHERE json_valid(f.payload) AND json_type(CAST(f.payload AS JSON), '$.rates') = 'OBJECT'
            AND json_type(CAST(f.payload AS JSON), '$.date') = 'VARCHAR'
            AND regexp_full_match(CAST(f.payload AS JSON) ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(CAST(f.payload AS JSON) ->> '$.date', '%Y-%m-%d') IS NOT NULL
            AND json_type(CAST(f.payload AS JSON)) = 'OBJECT'
            AND f.id NOT IN (SELECT snapshot_id FROM ({fx_spot_rates}))),
       (SELECT count(*) FROM fx_snapshot)
