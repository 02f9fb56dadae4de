-- Report rows whose exact (state, jurisdiction) pair is in the crosswalk.
SELECT fips, admin2, province_state, country_region, confirmed, deaths, recovered, sub_area, ingested_at, year, month, day FROM daily_reports r
WHERE EXISTS (SELECT 1 FROM county_crosswalk x WHERE x.stname = r.province_state AND x.admin2 = r.admin2)
