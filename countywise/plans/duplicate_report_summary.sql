-- Per daily file: rows, distinct rows, repeats and restated jurisdiction days.
WITH r AS (SELECT fips, admin2, province_state, country_region, last_update, lat, long_, confirmed, deaths, recovered, active, combined_key, incident_rate, case_fatality_ratio, sub_area, source_file, ingested_at, year, month, day, count(*) AS copies FROM daily_reports GROUP BY ALL),
k AS (
    SELECT source_file, country_region, province_state, admin2, sub_area, year, month, day,
           sum(copies) AS n, count(*) AS nd
    FROM r GROUP BY ALL
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(nd) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - sum(nd) AS BIGINT) AS repeated, count(*) FILTER (WHERE nd >= 2) AS restated_keys
FROM k GROUP BY 1
