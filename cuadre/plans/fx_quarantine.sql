-- FX feed snapshots whose payload cannot be read, with the first reason that applies.
WITH s AS (
    SELECT id, fetched_at, provider, payload,
           CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
    FROM fx_snapshot
), r AS (
    SELECT *,
           CASE WHEN j IS NULL THEN 'not json'
                WHEN json_type(j) <> 'OBJECT' THEN 'not an object'
                WHEN json_type(j, '$.rates') IS DISTINCT FROM 'OBJECT' THEN 'rates not an object'
                WHEN json_type(j, '$.date') IS DISTINCT FROM 'VARCHAR'
                     OR NOT regexp_full_match(j ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR try_strptime(j ->> '$.date', '%Y-%m-%d') IS NULL THEN 'bad date' END AS reason
    FROM s
)
SELECT id AS snapshot_id, fetched_at, provider, reason, payload FROM r WHERE reason IS NOT NULL
