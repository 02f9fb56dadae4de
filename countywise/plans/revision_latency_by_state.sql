-- Delay from report day to correction, per state and report month, distinct deliveries.
WITH r AS (
    SELECT DISTINCT fips, admin2, province_state, country_region, report_date, confirmed, deaths, recovered,
           revised_at, note
    FROM report_revisions
    WHERE country_region = 'US' AND province_state IS NOT NULL
),
k AS (
    SELECT lower(nfc_normalize(trim(province_state))) AS province_state,
           CAST(date_trunc('month', report_date) AS DATE) AS report_month,
           datediff('day', report_date, CAST(revised_at AS DATE)) AS d
    FROM r
)
SELECT province_state, report_month, count(*) AS revisions, avg(d) AS mean_delay_days,
       CAST(max(d) AS INTEGER) AS max_delay_days, count(*) FILTER (WHERE d > 7) AS late_revisions
FROM k GROUP BY 1, 2
