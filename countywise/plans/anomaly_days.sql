-- Days whose confirmed change lies beyond three SDs of the previous 28 changes.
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
b AS (
    SELECT admin2, province_state, report_date, change_confirmed,
           count(*) OVER w28 AS n, avg(change_confirmed::DOUBLE) OVER w28 AS baseline_mean,
           stddev_pop(change_confirmed::DOUBLE) OVER w28 AS baseline_sd
    FROM c
    WINDOW w28 AS (PARTITION BY admin2, province_state ORDER BY report_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT admin2, province_state, report_date, change_confirmed, baseline_mean, baseline_sd,
       CASE WHEN change_confirmed > baseline_mean + 3 * baseline_sd THEN 'high' ELSE 'low' END AS direction
FROM b
WHERE n >= 7 AND (change_confirmed > baseline_mean + 3 * baseline_sd OR change_confirmed < baseline_mean - 3 * baseline_sd)
