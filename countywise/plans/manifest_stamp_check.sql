-- Whether each manifest row's date, time and name agree with one run stamp.
WITH g AS (SELECT run_date, run_time, dbtable, count(*) AS copies FROM run_manifest GROUP BY 1, 2, 3),
s AS (SELECT *, try_strptime(regexp_extract(dbtable, '(\d{8}_\d{4})$', 1), '%Y%m%d_%H%M') AS stamp FROM g)
SELECT run_date, run_time, dbtable, stamp,
       coalesce(stamp IS NOT NULL AND run_date = strftime(stamp, '%Y-%m-%d') AND run_time = strftime(stamp, '%H%M'), false)
           AS consistent,
       copies
FROM s
