-- One population per selected capital-area reporting entity.
WITH sel AS (
    SELECT DISTINCT * FROM county_population
    WHERE (stname = 'Virginia' AND (contains(lower(ctyname), 'fairfax') OR contains(lower(ctyname), 'loudoun')
                                    OR contains(lower(ctyname), 'alexandria') OR contains(lower(ctyname), 'arlington')))
       OR (stname = 'District of Columbia' AND contains(lower(ctyname), 'district'))
       OR (stname = 'Maryland' AND contains(lower(ctyname), 'montgomery'))
),
xw AS (
    SELECT stname, lower(trim(ctyname)) AS k, min(admin2) AS admin2, count(DISTINCT admin2) AS n
    FROM county_crosswalk WHERE admin2 IS NOT NULL GROUP BY 1, 2
),
e AS (
    SELECT xw.admin2, sel.stname AS province_state, CAST(sum(sel.popestimate2019) AS BIGINT) AS population,
           count(*) AS lines
    FROM sel JOIN xw ON xw.stname = sel.stname AND xw.k = lower(trim(sel.ctyname)) AND xw.n = 1
    GROUP BY 1, 2
)
SELECT * FROM e
