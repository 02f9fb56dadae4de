-- Daily summed running totals of the capital-area entities in the report period.
WITH sel AS (
    SELECT DISTINCT * FROM county_population
    WHERE (stname = 'Virginia' AND (contains(lower(ctyname), 'fairfax') OR contains(lower(ctyname), 'loudoun')
                                    OR contains(lower(ctyname), 'alexandria') OR contains(lower(ctyname), 'arlington')))
       OR (stname = 'District of Columbia' AND contains(lower(ctyname), 'district'))
       OR (stname = 'Maryland' AND contains(lower(ctyname), 'montgomery'))
),
xw AS (
    SELECT stname, lower(trim(ctyname)) AS k, min(admin2) AS admin2, count(DISTINCT admin2) AS n
    FROM county_crosswalk WHERE admin2 IS NOT NULL GROUP BY 1, 2
),
e AS (
    SELECT xw.admin2, sel.stname AS province_state, CAST(sum(sel.popestimate2019) AS BIGINT) AS population,
           count(*) AS lines
    FROM sel JOIN xw ON xw.stname = sel.stname AND xw.k = lower(trim(sel.ctyname)) AND xw.n = 1
    GROUP BY 1, 2
),
rp AS (
    SELECT DISTINCT * FROM daily_reports
    WHERE country_region = 'US' AND try_cast(year AS INTEGER) = 2020 AND try_cast(month AS INTEGER) > 3
      AND try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) IS NOT NULL
),
t AS (
    SELECT e.admin2, e.province_state, e.population, try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) AS report_date,
           CAST(sum(rp.confirmed) AS BIGINT) AS confirmed, CAST(sum(rp.deaths) AS BIGINT) AS deaths,
           CAST(sum(rp.recovered) AS BIGINT) AS recovered
    FROM rp JOIN e ON lower(trim(rp.admin2)) = lower(trim(e.admin2))
                  AND lower(trim(rp.province_state)) = lower(trim(e.province_state))
    GROUP BY 1, 2, 3, 4
)
SELECT strftime(report_date, '%Y-%m-%d') || ' 00:00:00' AS date, confirmed AS "numConfirmed",
       deaths AS "numDeaths", recovered AS "numRecovered", admin2, province_state,
       admin2 || ' - ' || province_state AS county
FROM t
