-- Daily totals with each jurisdiction's spread over sub-areas.
WITH d AS (
    SELECT DISTINCT * FROM daily_reports
    WHERE country_region = 'US' AND admin2 IS NOT NULL AND province_state IS NOT NULL
      AND try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) IS NOT NULL
),
s AS (
    SELECT lower(nfc_normalize(trim(admin2))) AS admin2, lower(nfc_normalize(trim(province_state))) AS province_state, sub_area,
           try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) AS report_date, sum(confirmed) AS confirmed, count(*) AS rows
    FROM d GROUP BY 1, 2, 3, 4
)
SELECT admin2, province_state, report_date, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(rows) AS BIGINT) AS rows,
       count(sub_area) AS sub_areas, max(rows) AS max_sub_area_rows
FROM s GROUP BY 1, 2, 3
