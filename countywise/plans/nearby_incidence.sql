-- Incidence of every jurisdiction and of all within 50 km of it, by comparing all pairs.
WITH d AS (
    SELECT DISTINCT * FROM daily_reports
    WHERE country_region = 'US' AND admin2 IS NOT NULL AND province_state IS NOT NULL
      AND try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) IS NOT NULL
),
k AS (
    SELECT lower(nfc_normalize(trim(admin2))) AS admin2, lower(nfc_normalize(trim(province_state))) AS province_state,
           make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS report_date,
           ingested_at, confirmed, lat, long_
    FROM d
),
t AS (SELECT admin2, province_state, report_date, sum(confirmed) AS confirmed FROM k GROUP BY ALL),
c AS (
    SELECT *, coalesce(confirmed - lag(confirmed) OVER (PARTITION BY admin2, province_state ORDER BY report_date), 0) AS change
    FROM t
),
n AS (
    SELECT admin2, province_state, coalesce(sum(change) FILTER (report_date > (SELECT max(report_date) FROM t) - 14), 0) AS new
    FROM c GROUP BY ALL
),
l AS (
    SELECT admin2, province_state, lat, long_,
           row_number() OVER (PARTITION BY admin2, province_state ORDER BY ingested_at DESC, lat, long_) AS nth
    FROM k WHERE lat BETWEEN -90 AND 90 AND long_ BETWEEN -180 AND 180
),
m AS (
    SELECT u.admin2, u.province_state, sum(l.popestimate2019) AS population
    FROM (
        SELECT geo_id, min(admin2) AS admin2, min(stname) AS province_state
        FROM county_crosswalk GROUP BY geo_id HAVING count(DISTINCT admin2) = 1
    ) u
    LEFT JOIN (SELECT DISTINCT * FROM county_population) l ON l.geo_id = u.geo_id
    GROUP BY 1, 2
),
p AS (
    SELECT lower(nfc_normalize(trim(admin2))) AS admin2, lower(nfc_normalize(trim(province_state))) AS province_state,
           sum(population) AS population
    FROM m GROUP BY 1, 2
),
j AS (
    SELECT * FROM n JOIN (SELECT * FROM l WHERE nth = 1) USING (admin2, province_state) JOIN p USING (admin2, province_state)
    WHERE population > 0
)
SELECT a.admin2, a.province_state, CAST(a.new AS BIGINT) AS new_14d, a.new * 100000.0::DOUBLE / a.population AS incidence,
       count(*) AS members, CAST(sum(b.new) AS BIGINT) AS area_new_14d, CAST(sum(b.population) AS BIGINT) AS area_population,
       sum(b.new) * 100000.0::DOUBLE / sum(b.population) AS area_incidence
FROM j a JOIN j b
  ON 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
       + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.long_ - a.long_) / 2), 2)))) <= 50
GROUP BY a.admin2, a.province_state, a.new, a.population
