-- Daily totals with the winning correction applied per jurisdiction and day.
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
rv AS (
    SELECT lower(nfc_normalize(trim(admin2))) AS admin2, lower(nfc_normalize(trim(province_state))) AS province_state,
           report_date, revision_id, confirmed, deaths, recovered,
           row_number() OVER (PARTITION BY lower(nfc_normalize(trim(admin2))), lower(nfc_normalize(trim(province_state))), report_date
                              ORDER BY revised_at DESC, revision_id DESC) AS rn
    FROM report_revisions
    WHERE country_region = 'US' AND admin2 IS NOT NULL AND province_state IS NOT NULL
),
w AS (SELECT * FROM rv WHERE rn = 1)
SELECT coalesce(t.admin2, w.admin2) AS admin2, coalesce(t.province_state, w.province_state) AS province_state,
       coalesce(t.report_date, w.report_date) AS report_date,
       coalesce(w.confirmed, t.confirmed) AS confirmed, coalesce(w.deaths, t.deaths) AS deaths,
       coalesce(w.recovered, t.recovered) AS recovered,
       w.revision_id IS NOT NULL AS revised, w.revision_id
FROM t FULL JOIN w ON t.admin2 = w.admin2 AND t.province_state = w.province_state AND t.report_date = w.report_date
