-- Hours from report-day midnight to load, per state and report month.
WITH d AS (
    SELECT DISTINCT * FROM daily_reports
    WHERE country_region = 'US' AND province_state IS NOT NULL AND try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) IS NOT NULL
),
h AS (
    SELECT province_state, CAST(date_trunc('month', try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER)))) AS DATE) AS report_month,
           CAST(floor(epoch(ingested_at - CAST(try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) AS TIMESTAMP)) / 3600) AS BIGINT) AS hrs
    FROM d
)
SELECT province_state, report_month, count(*) AS rows, count(*) FILTER (WHERE hrs > 48) AS late_rows,
       max(hrs) AS max_latency_hours
FROM h GROUP BY 1, 2
