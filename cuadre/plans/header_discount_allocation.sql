-- Header discount amount spread evenly over each document's lines. Shares are
-- rounded half away from zero to 6 dp with integer arithmetic.
WITH l AS (
    SELECT DISTINCT ON (market, obj_type, doc_entry, vis_order) * FROM ledger_line
), d AS (
    SELECT market, obj_type, doc_entry, max(vis_order) + 1 AS positions, count(*) AS line_count,
           max(disc_sum) AS dsum
    FROM l GROUP BY ALL
), s AS (
    SELECT l.market, l.obj_type, l.doc_entry, l.vis_order, d.dsum, d.positions, d.line_count,
           sign(d.dsum) * CASE WHEN l.obj_type = '14' THEN -1 ELSE 1 END AS sgn,
           CAST(abs(d.dsum) * 1000000 AS HUGEINT) AS m
    FROM l JOIN d USING (market, obj_type, doc_entry)
    WHERE d.dsum <> 0
)
SELECT market, obj_type, doc_entry, vis_order, CAST(dsum AS DECIMAL(18,2)) AS disc_sum,
       CAST(positions AS INTEGER) AS positions, CAST(line_count AS INTEGER) AS line_count,
       CAST(sgn * CAST((m * 2 + positions) // (2 * positions) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS share_by_position,
       CAST(sgn * CAST((m * 2 + line_count) // (2 * line_count) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS share_by_count
FROM s
