-- Per state and report day: share of the state's mapped jurisdictions reporting.
WITH d AS (
    SELECT DISTINCT * FROM daily_reports
    WHERE country_region = 'US' AND admin2 IS NOT NULL AND province_state IS NOT NULL
      AND try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) IS NOT NULL
),
t AS (
    SELECT lower(nfc_normalize(trim(admin2))) AS admin2,
           lower(nfc_normalize(trim(province_state))) AS province_state,
           try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) AS report_date,
           CAST(sum(confirmed) AS BIGINT) AS confirmed,
           CAST(sum(deaths) AS BIGINT) AS deaths,
           CAST(sum(recovered) AS BIGINT) AS recovered,
           count(*) AS rows
    FROM d GROUP BY 1, 2, 3
),
e AS (
    SELECT DISTINCT lower(nfc_normalize(trim(stname))) AS province_state, lower(nfc_normalize(trim(admin2))) AS admin2
    FROM county_crosswalk WHERE admin2 IS NOT NULL
),
n AS (SELECT province_state, count(*) AS expected FROM e GROUP BY 1),
days AS (SELECT DISTINCT report_date FROM t),
rep AS (
    SELECT t.province_state, t.report_date, count(*) AS reporting
    FROM t JOIN e ON t.admin2 = e.admin2 AND t.province_state = e.province_state GROUP BY 1, 2
)
SELECT n.province_state, days.report_date, n.expected, coalesce(rep.reporting, 0) AS reporting,
       coalesce(rep.reporting, 0)::DOUBLE / n.expected AS coverage
FROM n CROSS JOIN days
LEFT JOIN rep ON rep.province_state = n.province_state AND rep.report_date = days.report_date
