-- Capital-area trends over confirmed, deaths, recovered and active, generated names.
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
           CAST(sum(rp.recovered) AS BIGINT) AS recovered, CAST(sum(rp.active) AS BIGINT) AS active
    FROM rp JOIN e ON lower(trim(rp.admin2)) = lower(trim(e.admin2))
                  AND lower(trim(rp.province_state)) = lower(trim(e.province_state))
    GROUP BY 1, 2, 3, 4
),
r AS (
    SELECT *,
           CASE WHEN population > 0 AND ((abs(confirmed)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(confirmed) * ((abs(confirmed)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS confirmed_per_m,
           CASE WHEN population > 0 AND ((abs(deaths)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(deaths) * ((abs(deaths)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS deaths_per_m,
           CASE WHEN population > 0 AND ((abs(recovered)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(recovered) * ((abs(recovered)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS recovered_per_m,
           CASE WHEN population > 0 AND ((abs(active)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(active) * ((abs(active)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS active_per_m
    FROM t
),
l AS (
    SELECT *,
           lag(confirmed) OVER w AS prev_confirmed,
           lag(confirmed_per_m) OVER w AS prev_confirmed_per_m,
           lag(deaths) OVER w AS prev_deaths,
           lag(deaths_per_m) OVER w AS prev_deaths_per_m,
           lag(recovered) OVER w AS prev_recovered,
           lag(recovered_per_m) OVER w AS prev_recovered_per_m,
           lag(active) OVER w AS prev_active,
           lag(active_per_m) OVER w AS prev_active_per_m
    FROM r WINDOW w AS (PARTITION BY admin2, province_state ORDER BY report_date)
),
c AS (
    SELECT *,
           coalesce(confirmed - prev_confirmed, 0) AS change_confirmed,
           coalesce(confirmed_per_m - prev_confirmed_per_m, 0) AS change_confirmed_per_m,
           coalesce(deaths - prev_deaths, 0) AS change_deaths,
           coalesce(deaths_per_m - prev_deaths_per_m, 0) AS change_deaths_per_m,
           coalesce(recovered - prev_recovered, 0) AS change_recovered,
           coalesce(recovered_per_m - prev_recovered_per_m, 0) AS change_recovered_per_m,
           coalesce(active - prev_active, 0) AS change_active,
           coalesce(active_per_m - prev_active_per_m, 0) AS change_active_per_m
    FROM l
),
tr AS (
    SELECT *,
           CAST(CAST(sign(CAST(sum(change_confirmed_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_confirmed_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_confirmed_per_m,
           CAST(CAST(sign(CAST(sum(change_deaths_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_deaths_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_deaths_per_m,
           CAST(CAST(sign(CAST(sum(change_recovered_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_recovered_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_recovered_per_m,
           CAST(CAST(sign(CAST(sum(change_active_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_active_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_active_per_m
    FROM c
)
SELECT admin2, province_state, report_date,
       confirmed, confirmed_per_m AS confirmed_rate, change_confirmed AS confirmed_change,
       change_confirmed_per_m AS confirmed_rate_change, mean_confirmed_per_m AS confirmed_rate_mean,
       active, active_per_m AS active_rate, change_active AS active_change,
       change_active_per_m AS active_rate_change, mean_active_per_m AS active_rate_mean
FROM tr
