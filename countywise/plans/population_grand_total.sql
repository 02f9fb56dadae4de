-- Ungrouped totals of the three estimate columns.
SELECT CAST(sum(census2010pop) AS BIGINT) AS census2010pop, CAST(sum(popestimate2018) AS BIGINT) AS popestimate2018,
       CAST(sum(popestimate2019) AS BIGINT) AS popestimate2019, count(*) AS lines
FROM county_population
