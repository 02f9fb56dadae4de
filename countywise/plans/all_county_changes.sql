-- Previous values and changes of totals and rates per US jurisdiction.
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
s AS (SELECT t.*, p.population FROM t LEFT JOIN p USING (admin2, province_state)),
r AS (
    SELECT *,
           CASE WHEN population > 0 AND ((abs(confirmed)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(confirmed) * ((abs(confirmed)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS confirmed_per_m,
           CASE WHEN population > 0 AND ((abs(deaths)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(deaths) * ((abs(deaths)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS deaths_per_m,
           CASE WHEN population > 0 AND ((abs(recovered)::HUGEINT * 2000000 + population) // (2 * population)) < 10000000000 THEN CAST(sign(recovered) * ((abs(recovered)::HUGEINT * 2000000 + population) // (2 * population)) AS DECIMAL(10,0)) END AS recovered_per_m
    FROM s
),
l AS (
    SELECT *,
           lag(confirmed) OVER w AS prev_confirmed,
           lag(confirmed_per_m) OVER w AS prev_confirmed_per_m,
           lag(deaths) OVER w AS prev_deaths,
           lag(deaths_per_m) OVER w AS prev_deaths_per_m,
           lag(recovered) OVER w AS prev_recovered,
           lag(recovered_per_m) OVER w AS prev_recovered_per_m
    FROM r WINDOW w AS (PARTITION BY admin2, province_state ORDER BY report_date)
),
c AS (
    SELECT *,
           coalesce(confirmed - prev_confirmed, 0) AS change_confirmed,
           coalesce(confirmed_per_m - prev_confirmed_per_m, 0) AS change_confirmed_per_m,
           coalesce(deaths - prev_deaths, 0) AS change_deaths,
           coalesce(deaths_per_m - prev_deaths_per_m, 0) AS change_deaths_per_m,
           coalesce(recovered - prev_recovered, 0) AS change_recovered,
           coalesce(recovered_per_m - prev_recovered_per_m, 0) AS change_recovered_per_m
    FROM l
),
tr AS (
    SELECT *,
           CAST(CAST(sign(CAST(sum(change_confirmed_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_confirmed_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_confirmed_per_m,
           CAST(CAST(sign(CAST(sum(change_deaths_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_deaths_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_deaths_per_m,
           CAST(CAST(sign(CAST(sum(change_recovered_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * ((abs(CAST(sum(change_recovered_per_m) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS HUGEINT)) * 20000 + count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)) // (2 * count(*) OVER (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))) AS DOUBLE) / 10000 AS DECIMAL(15,4)) AS mean_recovered_per_m
    FROM c
)
SELECT admin2, province_state, report_date,
       prev_confirmed, change_confirmed, prev_deaths, change_deaths, prev_recovered, change_recovered,
       prev_confirmed_per_m, change_confirmed_per_m, prev_deaths_per_m, change_deaths_per_m,
       prev_recovered_per_m, change_recovered_per_m
FROM tr
