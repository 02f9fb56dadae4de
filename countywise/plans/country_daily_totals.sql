-- Daily totals per country over distinct validly dated rows.
WITH d AS (SELECT DISTINCT * FROM daily_reports WHERE try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) IS NOT NULL)
SELECT country_region, try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) AS report_date, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered, count(*) AS rows
FROM d GROUP BY 1, 2
