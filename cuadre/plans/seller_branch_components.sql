-- Groups of stores linked by sellers working in more than one of them.
WITH RECURSIVE m AS (
    SELECT DISTINCT u.id AS seller, b.branch
    FROM app_user u, unnest(u.branch_ids) AS b(branch)
    WHERE b.branch IN (SELECT id FROM pos_config)
), e AS (
    SELECT a.branch AS src, b.branch AS dst FROM m a JOIN m b ON a.seller = b.seller
), reach(node, comp) AS (
    SELECT id, id FROM pos_config
    UNION
    SELECT e.dst, r.comp FROM reach r JOIN e ON e.src = r.node
), c AS (
    SELECT node, min(comp) AS comp FROM reach GROUP BY node
)
SELECT c.node AS store_id, c.comp AS component, CAST(count(*) OVER (PARTITION BY c.comp) AS INTEGER) AS size,
       coalesce((SELECT count(DISTINCT m.seller) FROM m JOIN c c2 ON c2.node = m.branch WHERE c2.comp = c.comp), 0) AS sellers
FROM c
