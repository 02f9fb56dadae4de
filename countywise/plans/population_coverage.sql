-- Jurisdictions with reports but no population, and populations without reports.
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
m AS (
    SELECT u.admin2, u.province_state, CAST(sum(l.popestimate2019) AS BIGINT) AS population,
           count(DISTINCT u.geo_id) AS members
    FROM (
        SELECT geo_id, min(admin2) AS admin2, min(stname) AS province_state
        FROM county_crosswalk GROUP BY geo_id HAVING count(DISTINCT admin2) = 1
    ) u
    LEFT JOIN (SELECT DISTINCT * FROM county_population) l ON l.geo_id = u.geo_id
    GROUP BY 1, 2
),
p AS (
    SELECT lower(nfc_normalize(trim(admin2))) AS admin2, lower(nfc_normalize(trim(province_state))) AS province_state,
           CAST(sum(population) AS BIGINT) AS population
    FROM m GROUP BY 1, 2
),
r AS (SELECT admin2, province_state, count(DISTINCT report_date) AS report_days FROM t GROUP BY 1, 2)
SELECT coalesce(r.admin2, p.admin2) AS admin2, coalesce(r.province_state, p.province_state) AS province_state,
       CASE WHEN p.admin2 IS NULL THEN 'no_population' ELSE 'no_reports' END AS side,
       coalesce(r.report_days, 0) AS report_days, p.population
FROM r FULL JOIN p ON r.admin2 = p.admin2 AND r.province_state = p.province_state
WHERE r.admin2 IS NULL OR p.admin2 IS NULL
