-- Each distinct report row once with its number of copies.
SELECT fips, admin2, province_state, country_region, last_update, lat, long_, confirmed, deaths, recovered, active, combined_key, incident_rate, case_fatality_ratio, sub_area, source_file, ingested_at, year, month, day, count(*) AS copies FROM daily_reports GROUP BY ALL
