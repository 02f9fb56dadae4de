-- Report days where a running total fell, per measure, with the drop.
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
ch AS (
    SELECT *,
           lag(confirmed) OVER w AS prev_confirmed, lag(deaths) OVER w AS prev_deaths,
           lag(recovered) OVER w AS prev_recovered
    FROM t WINDOW w AS (PARTITION BY admin2, province_state ORDER BY report_date)
),
c AS (
    SELECT *, coalesce(confirmed - prev_confirmed, 0) AS change_confirmed,
           coalesce(deaths - prev_deaths, 0) AS change_deaths,
           coalesce(recovered - prev_recovered, 0) AS change_recovered
    FROM ch
)
SELECT admin2, province_state, report_date, 'confirmed' AS measure, prev_confirmed AS previous, confirmed AS current,
       prev_confirmed - confirmed AS "drop" FROM c WHERE change_confirmed < 0
UNION ALL
SELECT admin2, province_state, report_date, 'deaths', prev_deaths, deaths, prev_deaths - deaths FROM c WHERE change_deaths < 0
UNION ALL
SELECT admin2, province_state, report_date, 'recovered', prev_recovered, recovered, prev_recovered - recovered
FROM c WHERE change_recovered < 0
