-- Per state: distinct US rows, checkable rows, and rows whose active figure disagrees.
WITH d AS (SELECT DISTINCT * FROM daily_reports WHERE country_region = 'US')
SELECT province_state, count(*) AS rows,
       count(*) FILTER (WHERE active IS NOT NULL AND confirmed IS NOT NULL AND deaths IS NOT NULL
                        AND recovered IS NOT NULL) AS checkable,
       count(*) FILTER (WHERE active IS NOT NULL AND confirmed IS NOT NULL AND deaths IS NOT NULL
                        AND recovered IS NOT NULL AND active <> confirmed - deaths - recovered) AS mismatched
FROM d GROUP BY 1
