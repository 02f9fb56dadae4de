-- Each jurisdiction's week with the most new cases, earliest on ties.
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
),
w AS (
    SELECT admin2, province_state, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
           CAST(sum(change_confirmed) AS BIGINT) AS new_confirmed
    FROM c GROUP BY 1, 2, 3
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY admin2, province_state ORDER BY new_confirmed DESC, week_start) AS rn,
           sum(new_confirmed) OVER (PARTITION BY admin2, province_state) AS total_confirmed,
           count(*) OVER (PARTITION BY admin2, province_state) AS weeks
    FROM w
)
SELECT admin2, province_state, week_start AS peak_week_start, new_confirmed AS peak_new_confirmed,
       CAST(total_confirmed AS BIGINT) AS total_confirmed, CAST(weeks AS INTEGER) AS weeks
FROM r WHERE rn = 1
