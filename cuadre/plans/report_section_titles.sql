-- Titles of the sections of every due report.
WITH due AS (
    SELECT DISTINCT run_date, report, day FROM (
{report_calendar}
)
), part AS (
    SELECT *, report IN ('report_cr', 'report_gt', 'report_gt_weekend', 'report_gt_month', 'report_pa', 'report_hn_monday') AS split
    FROM due
), named AS (
    SELECT *, day(day) || ' DE ' || ['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO', 'SEPTIEMBRE',
                                     'OCTUBRE', 'NOVIEMBRE', 'DICIEMBRE'][month(day)] AS d FROM part
), sections AS (
    SELECT * FROM (VALUES ('day', 'stores', 1, 'INFORME FECHA A FECHA '), ('day', 'channel', 2, 'CANAL MODERNO FECHA A FECHA '),
                          ('day', 'all', 3, 'TOTAL FECHA A FECHA '), ('mtd', 'stores', 4, 'INFORME ACUMULADO DEL 1 AL '),
                          ('mtd', 'channel', 5, 'CANAL MODERNO ACUMULADO '), ('mtd', 'all', 6, 'TOTAL ACUMULADO '))
                  v(period, section, place, title)
)
SELECT run_date, report, period, section,
       CASE WHEN split THEN place WHEN period = 'day' THEN 1 ELSE 2 END::INTEGER AS position, title || d AS title
FROM named JOIN sections ON split OR section = 'stores'
