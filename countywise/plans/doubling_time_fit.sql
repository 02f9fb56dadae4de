-- Least-squares growth of ln(confirmed) over the 14 days ending on each report day.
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
f AS (
    SELECT admin2, province_state, report_date,
           regr_slope(ln(confirmed), epoch(report_date) / 86400.0) OVER w AS slope,
           count(*) OVER w AS points
    FROM t WHERE confirmed > 0
    WINDOW w AS (PARTITION BY admin2, province_state ORDER BY report_date
                 RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW)
)
SELECT admin2, province_state, report_date, slope,
       CASE WHEN slope > 0 THEN ln(2) / slope END AS doubling_days, CAST(points AS INTEGER) AS points
FROM f WHERE points >= 7
