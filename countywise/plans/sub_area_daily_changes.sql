-- Daily totals and confirmed change per sub-area of multi-line jurisdictions.
WITH d AS (
    SELECT DISTINCT * FROM daily_reports
    WHERE try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) IS NOT NULL
),
s AS (
    SELECT lower(nfc_normalize(trim(admin2))) AS admin2, lower(nfc_normalize(trim(province_state))) AS province_state, sub_area,
           try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) AS report_date, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths
    FROM d WHERE sub_area IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT admin2, province_state, sub_area, report_date, confirmed, deaths,
       coalesce(confirmed - lag(confirmed) OVER (PARTITION BY admin2, province_state, sub_area ORDER BY report_date), 0)
           AS change_confirmed
FROM s
