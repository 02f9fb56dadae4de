-- Trend rows added, removed or changed between the 2020-09-01 and 2020-12-01 load cut-offs.
WITH sel_a AS (
    SELECT DISTINCT * FROM county_population
    WHERE (stname = 'Virginia' AND (contains(lower(ctyname), 'fairfax') OR contains(lower(ctyname), 'loudoun')
                                    OR contains(lower(ctyname), 'alexandria') OR contains(lower(ctyname), 'arlington')))
       OR (stname = 'District of Columbia' AND contains(lower(ctyname), 'district'))
       OR (stname = 'Maryland' AND contains(lower(ctyname), 'montgomery'))
),
xw_a AS (
    SELECT stname, lower(trim(ctyname)) AS k, min(admin2) AS admin2, count(DISTINCT admin2) AS n
    FROM county_crosswalk WHERE admin2 IS NOT NULL GROUP BY 1, 2
),
e_a AS (
    SELECT xw_a.admin2, sel_a.stname AS province_state, CAST(sum(sel_a.popestimate2019) AS BIGINT) AS population,
           count(*) AS lines
    FROM sel_a JOIN xw_a ON xw_a.stname = sel_a.stname AND xw_a.k = lower(trim(sel_a.ctyname)) AND xw_a.n = 1
    GROUP BY 1, 2
),
rp_a AS (
    SELECT DISTINCT * FROM daily_reports
    WHERE country_region = 'US' AND try_cast(year AS INTEGER) = 2020 AND try_cast(month AS INTEGER) > 3
      AND try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) IS NOT NULL
      AND ingested_at <= TIMESTAMP '2020-09-01 00:00:00'
),
t_a AS (
    SELECT e_a.admin2, e_a.province_state, e_a.population, try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) AS report_date,
           CAST(sum(rp_a.confirmed) AS BIGINT) AS confirmed, CAST(sum(rp_a.deaths) AS BIGINT) AS deaths,
           CAST(sum(rp_a.recovered) AS BIGINT) AS recovered
    FROM rp_a JOIN e_a ON lower(trim(rp_a.admin2)) = lower(trim(e_a.admin2))
                  AND lower(trim(rp_a.province_state)) = lower(trim(e_a.province_state))
    GROUP BY 1, 2, 3, 4
),
r_a AS (
    SELECT *,
           CASE WHEN population > 0 AND ((abs(confirmed)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(confirmed) * ((abs(confirmed)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS confirmed_per_m,
           CASE WHEN population > 0 AND ((abs(deaths)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(deaths) * ((abs(deaths)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS deaths_per_m,
           CASE WHEN population > 0 AND ((abs(recovered)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(recovered) * ((abs(recovered)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS recovered_per_m
    FROM t_a
),
l_a AS (
    SELECT *,
           lag(confirmed) OVER w AS prev_confirmed,
           lag(confirmed_per_m) OVER w AS prev_confirmed_per_m,
           lag(deaths) OVER w AS prev_deaths,
           lag(deaths_per_m) OVER w AS prev_deaths_per_m,
           lag(recovered) OVER w AS prev_recovered,
           lag(recovered_per_m) OVER w AS prev_recovered_per_m
    FROM r_a WINDOW w AS (PARTITION BY admin2, province_state ORDER BY report_date)
),
c_a AS (
    SELECT *,
           coalesce(confirmed - prev_confirmed, 0) AS change_confirmed,
           coalesce(confirmed_per_m - prev_confirmed_per_m, 0) AS change_confirmed_per_m,
           coalesce(deaths - prev_deaths, 0) AS change_deaths,
           coalesce(deaths_per_m - prev_deaths_per_m, 0) AS change_deaths_per_m,
           coalesce(recovered - prev_recovered, 0) AS change_recovered,
           coalesce(recovered_per_m - prev_recovered_per_m, 0) AS change_recovered_per_m
    FROM l_a
),
tr_a AS (
    SELECT *,
           CAST(CAST(sign(CAST(sum(change_confirmed_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_confirmed_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_confirmed_per_m,
           CAST(CAST(sign(CAST(sum(change_deaths_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_deaths_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_deaths_per_m,
           CAST(CAST(sign(CAST(sum(change_recovered_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_recovered_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_recovered_per_m
    FROM c_a
),
sel_b AS (
    SELECT DISTINCT * FROM county_population
    WHERE (stname = 'Virginia' AND (contains(lower(ctyname), 'fairfax') OR contains(lower(ctyname), 'loudoun')
                                    OR contains(lower(ctyname), 'alexandria') OR contains(lower(ctyname), 'arlington')))
       OR (stname = 'District of Columbia' AND contains(lower(ctyname), 'district'))
       OR (stname = 'Maryland' AND contains(lower(ctyname), 'montgomery'))
),
xw_b AS (
    SELECT stname, lower(trim(ctyname)) AS k, min(admin2) AS admin2, count(DISTINCT admin2) AS n
    FROM county_crosswalk WHERE admin2 IS NOT NULL GROUP BY 1, 2
),
e_b AS (
    SELECT xw_b.admin2, sel_b.stname AS province_state, CAST(sum(sel_b.popestimate2019) AS BIGINT) AS population,
           count(*) AS lines
    FROM sel_b JOIN xw_b ON xw_b.stname = sel_b.stname AND xw_b.k = lower(trim(sel_b.ctyname)) AND xw_b.n = 1
    GROUP BY 1, 2
),
rp_b AS (
    SELECT DISTINCT * FROM daily_reports
    WHERE country_region = 'US' AND try_cast(year AS INTEGER) = 2020 AND try_cast(month AS INTEGER) > 3
      AND try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) IS NOT NULL
      AND ingested_at <= TIMESTAMP '2020-12-01 00:00:00'
),
t_b AS (
    SELECT e_b.admin2, e_b.province_state, e_b.population, try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) AS report_date,
           CAST(sum(rp_b.confirmed) AS BIGINT) AS confirmed, CAST(sum(rp_b.deaths) AS BIGINT) AS deaths,
           CAST(sum(rp_b.recovered) AS BIGINT) AS recovered
    FROM rp_b JOIN e_b ON lower(trim(rp_b.admin2)) = lower(trim(e_b.admin2))
                  AND lower(trim(rp_b.province_state)) = lower(trim(e_b.province_state))
    GROUP BY 1, 2, 3, 4
),
r_b AS (
    SELECT *,
           CASE WHEN population > 0 AND ((abs(confirmed)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(confirmed) * ((abs(confirmed)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS confirmed_per_m,
           CASE WHEN population > 0 AND ((abs(deaths)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(deaths) * ((abs(deaths)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS deaths_per_m,
           CASE WHEN population > 0 AND ((abs(recovered)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(recovered) * ((abs(recovered)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS recovered_per_m
    FROM t_b
),
l_b AS (
    SELECT *,
           lag(confirmed) OVER w AS prev_confirmed,
           lag(confirmed_per_m) OVER w AS prev_confirmed_per_m,
           lag(deaths) OVER w AS prev_deaths,
           lag(deaths_per_m) OVER w AS prev_deaths_per_m,
           lag(recovered) OVER w AS prev_recovered,
           lag(recovered_per_m) OVER w AS prev_recovered_per_m
    FROM r_b WINDOW w AS (PARTITION BY admin2, province_state ORDER BY report_date)
),
c_b AS (
    SELECT *,
           coalesce(confirmed - prev_confirmed, 0) AS change_confirmed,
           coalesce(confirmed_per_m - prev_confirmed_per_m, 0) AS change_confirmed_per_m,
           coalesce(deaths - prev_deaths, 0) AS change_deaths,
           coalesce(deaths_per_m - prev_deaths_per_m, 0) AS change_deaths_per_m,
           coalesce(recovered - prev_recovered, 0) AS change_recovered,
           coalesce(recovered_per_m - prev_recovered_per_m, 0) AS change_recovered_per_m
    FROM l_b
),
tr_b AS (
    SELECT *,
           CAST(CAST(sign(CAST(sum(change_confirmed_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_confirmed_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_confirmed_per_m,
           CAST(CAST(sign(CAST(sum(change_deaths_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_deaths_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_deaths_per_m,
           CAST(CAST(sign(CAST(sum(change_recovered_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_recovered_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_recovered_per_m
    FROM c_b
),
a AS (
    SELECT strftime(report_date, '%Y-%m-%d') || ' 00:00:00' AS date, admin2, province_state,
           confirmed, deaths, recovered, confirmed_per_m, change_confirmed_per_m,
           mean_confirmed_per_m, mean_deaths_per_m, mean_recovered_per_m
    FROM tr_a
),
b AS (
    SELECT strftime(report_date, '%Y-%m-%d') || ' 00:00:00' AS date, admin2, province_state,
           confirmed, deaths, recovered, confirmed_per_m, change_confirmed_per_m,
           mean_confirmed_per_m, mean_deaths_per_m, mean_recovered_per_m
    FROM tr_b
),
j AS (
    SELECT coalesce(a.admin2, b.admin2) AS admin2, coalesce(a.province_state, b.province_state) AS province_state,
           coalesce(a.date, b.date) AS date,
           CASE WHEN a.date IS NULL THEN 'added' WHEN b.date IS NULL THEN 'removed'
                WHEN (a.confirmed, a.deaths, a.recovered, a.confirmed_per_m, a.change_confirmed_per_m,
                      a.mean_confirmed_per_m, a.mean_deaths_per_m, a.mean_recovered_per_m)
                     IS DISTINCT FROM
                     (b.confirmed, b.deaths, b.recovered, b.confirmed_per_m, b.change_confirmed_per_m,
                      b.mean_confirmed_per_m, b.mean_deaths_per_m, b.mean_recovered_per_m) THEN 'changed' END AS status,
           a.confirmed AS old_confirmed, b.confirmed AS new_confirmed,
           a.mean_confirmed_per_m AS old_moving_average, b.mean_confirmed_per_m AS new_moving_average
    FROM a FULL JOIN b ON a.admin2 = b.admin2 AND a.province_state = b.province_state AND a.date = b.date
)
SELECT * FROM j WHERE status IS NOT NULL
