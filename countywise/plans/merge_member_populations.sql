-- Population per report name, folding member units that share it.
WITH m AS (
    SELECT u.admin2, u.province_state, CAST(sum(l.popestimate2019) AS BIGINT) AS population,
           count(DISTINCT u.geo_id) AS members
    FROM (
        SELECT geo_id, min(admin2) AS admin2, min(stname) AS province_state
        FROM county_crosswalk GROUP BY geo_id HAVING count(DISTINCT admin2) = 1
    ) u
    LEFT JOIN (SELECT DISTINCT * FROM county_population) l ON l.geo_id = u.geo_id
    GROUP BY 1, 2
)
SELECT * FROM m
