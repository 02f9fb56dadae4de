-- Each stored (year, month, day) triple with its date and midnight text.
SELECT year, month, day, try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) AS report_date,
       strftime(try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))), '%Y-%m-%d') || ' 00:00:00' AS rendered, count(*) AS rows
FROM daily_reports GROUP BY 1, 2, 3
