-- Every distinct population line with its crosswalk report name and status.
WITH p AS (SELECT DISTINCT * FROM county_population),
x AS (
    SELECT stname, lower(trim(ctyname)) AS k, min(admin2) AS admin2, count(DISTINCT admin2) AS n
    FROM county_crosswalk WHERE admin2 IS NOT NULL GROUP BY 1, 2
)
SELECT p.geo_id, p.sumlev, p.ctyname, p.stname,
       CASE WHEN x.n = 1 THEN x.admin2 END AS admin2,
       CASE WHEN x.n IS NULL THEN 'unmapped' WHEN x.n = 1 THEN 'mapped' ELSE 'ambiguous' END AS status
FROM p LEFT JOIN x ON x.stname = p.stname AND x.k = lower(trim(p.ctyname))
