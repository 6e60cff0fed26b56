-- Current version of each POS ticket header and its number of distinct versions.
SELECT id, name, config_id, user_id, partner_id, state, date_order, create_date, write_date,
       CAST(versions AS INTEGER) AS versions
FROM (
    SELECT *, count(*) OVER (PARTITION BY id) AS versions,
           row_number() OVER (
               PARTITION BY id
               ORDER BY write_date DESC,
                        CASE state WHEN 'draft' THEN 0 WHEN 'paid' THEN 1 WHEN 'done' THEN 2
                                   WHEN 'invoiced' THEN 3 WHEN 'cancel' THEN 4 ELSE -1 END DESC,
                        name DESC NULLS LAST, config_id DESC NULLS LAST, user_id DESC NULLS LAST,
                        partner_id DESC NULLS LAST, date_order DESC NULLS LAST,
                        create_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM pos_order)) WHERE rn = 1
