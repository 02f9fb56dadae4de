-- US report rows of 2020 after March.
SELECT fips, admin2, province_state, country_region, confirmed, deaths, recovered, sub_area, ingested_at, year, month, day FROM daily_reports
WHERE country_region = 'US' AND try_cast(year AS INTEGER) = 2020 AND try_cast(month AS INTEGER) > 3
