-- Amount texts in US or Latin style parsed back to numbers; bad or missing text gives 0.
WITH v AS (SELECT DISTINCT sales FROM ({store_month_kpis})),
t AS (
    SELECT DISTINCT text, style FROM (
        SELECT format('{:,.2f}', sales) AS text, 'us' AS style FROM v
        UNION ALL
        SELECT translate(format('{:,.2f}', sales), ',.', '.,'), 'latin' FROM v
        UNION ALL
        SELECT * FROM (VALUES ('abc', 'us'), ('abc', 'latin'), ('', 'us'), ('', 'latin'),
                              (NULL, 'us'), (NULL, 'latin')) x(text, style))
), p AS (
    SELECT text, style,
           CASE WHEN style = 'us' THEN replace(text, ',', '')
                ELSE replace(replace(text, '.', ''), ',', '.') END AS plain
    FROM t
)
SELECT text, style,
       CAST(coalesce(CASE WHEN regexp_full_match(plain, '\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                          THEN TRY_CAST(trim(plain) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS parsed
FROM p
