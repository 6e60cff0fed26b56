-- Ledger and journal business units of CR and PA labelled as a store or the channel.
WITH u AS (
    SELECT DISTINCT market, unit FROM (
        SELECT market, ocrcode AS unit FROM ledger_line
        UNION ALL
        SELECT market, profit_code FROM journal_line) WHERE market IN ('CR', 'PA')
), n AS (
    SELECT u.market, u.unit, c.name,
           (u.unit IS NULL OR u.unit = '' OR c.name IS NULL OR trim(c.name) = ''
            OR (u.market = 'CR' AND u.unit IN ('CM1', 'CM2', 'CM3', 'CM4'))
            OR (u.market = 'PA' AND u.unit IN ('PCM', 'PWEB'))) AS is_channel
    FROM u LEFT JOIN pos_config c ON c.market = u.market AND c.code = u.unit
)
SELECT market, unit, name, CASE WHEN is_channel THEN 'CANAL MODERNO' ELSE name END AS label,
       CASE WHEN is_channel THEN 'channel' ELSE 'stores' END AS section
FROM n
