-- Seven times the median daily increment over each jurisdiction's last 14 report days.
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
    SELECT *, max(report_date) OVER (PARTITION BY admin2, province_state) AS last_day FROM c
),
r AS (
    SELECT admin2, province_state, last_day, report_date, greatest(change_confirmed, 0)::DOUBLE AS new_cases
    FROM w WHERE datediff('day', report_date, last_day) < 14
)
SELECT admin2, province_state, max(last_day) AS as_of,
       coalesce(sum(new_cases) FILTER (WHERE datediff('day', report_date, last_day) < 7), 0.0) AS last_week_new,
       median(new_cases) AS typical_daily_new,
       median(new_cases) * 7 AS forecast_next_week,
       CAST(count(*) AS INTEGER) AS points
FROM r GROUP BY 1, 2
