-- One row per readable FX payload and numeric rate (local units per USD).
WITH s AS (
    SELECT id, fetched_at, provider, CAST(payload AS JSON) AS j
    FROM fx_snapshot WHERE json_valid(payload)
), ok AS (
    SELECT * FROM s
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.rates') = 'OBJECT'
      AND json_type(j, '$.date') = 'VARCHAR'
      AND regexp_full_match(j ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(j ->> '$.date', '%Y-%m-%d') IS NOT NULL
)
SELECT id AS snapshot_id, fetched_at, provider, CAST(j ->> '$.date' AS DATE) AS rate_date,
       k AS currency, CAST(json_extract(j, '$.rates.' || k) AS DOUBLE) AS units_per_usd
FROM ok, unnest(json_keys(j, '$.rates')) AS t(k)
WHERE json_type(j, '$.rates.' || k) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT')
