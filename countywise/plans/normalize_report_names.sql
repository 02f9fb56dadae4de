-- Canonical spelling and clean codes for every stored jurisdiction spelling.
WITH w AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) AS white),
s AS (
    SELECT admin2, province_state, country_region, count(*) AS rows,
           list(regexp_replace(fips, '\.0$', '')) FILTER (WHERE fips IS NOT NULL) AS f
    FROM daily_reports GROUP BY 1, 2, 3
),
k AS (
    SELECT s.*, lower(nfc_normalize(trim(admin2, white))) AS ga, lower(nfc_normalize(trim(province_state, white))) AS gp,
           lower(nfc_normalize(trim(country_region, white))) AS gc, nfc_normalize(trim(admin2, white)) AS nfc
    FROM s, w
),
g AS (
    SELECT ga, gp, gc, arg_min(nfc, (-rows, nfc)) AS canonical_admin2,
           list_sort(list_distinct(flatten(list(f)))) AS fips_values
    FROM k GROUP BY 1, 2, 3
)
SELECT k.admin2, k.province_state, k.country_region, g.canonical_admin2, coalesce(g.fips_values, []::VARCHAR[]) AS fips_values,
       k.rows
FROM k JOIN g ON g.ga IS NOT DISTINCT FROM k.ga AND g.gp IS NOT DISTINCT FROM k.gp
             AND g.gc IS NOT DISTINCT FROM k.gc
