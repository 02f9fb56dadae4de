-- Total popestimate2019 and line count per exact (ctyname, stname).
SELECT ctyname, stname, CAST(sum(popestimate2019) AS BIGINT) AS population, count(*) AS lines
FROM county_population GROUP BY 1, 2
