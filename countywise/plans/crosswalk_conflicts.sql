-- Units whose crosswalk mapping is missing, nameless or ambiguous.
WITH pu AS (
    SELECT geo_id, min(ctyname) AS p_ctyname, min(stname) AS p_stname, bool_or(sumlev = '050') AS county
    FROM county_population GROUP BY 1
),
cw AS (
    SELECT geo_id, list_sort(list_distinct(list(admin2) FILTER (WHERE admin2 IS NOT NULL))) AS vals,
           arg_min(ctyname, ctyname) AS c_ctyname, arg_min(stname, ctyname) AS c_stname
    FROM county_crosswalk GROUP BY 1
),
u AS (
    SELECT coalesce(pu.geo_id, cw.geo_id) AS geo_id, coalesce(pu.p_ctyname, cw.c_ctyname) AS ctyname,
           coalesce(pu.p_stname, cw.c_stname) AS stname,
           CASE WHEN cw.geo_id IS NULL THEN 'missing'
                WHEN len(coalesce(cw.vals, [])) = 0 THEN 'no_name'
                WHEN len(cw.vals) >= 2 THEN 'ambiguous' END AS problem,
           coalesce(cw.vals, []::VARCHAR[]) AS admin2_values
    FROM pu FULL JOIN cw ON pu.geo_id = cw.geo_id
    WHERE coalesce(pu.county, false) OR cw.geo_id IS NOT NULL
)
SELECT * FROM u WHERE problem IS NOT NULL
