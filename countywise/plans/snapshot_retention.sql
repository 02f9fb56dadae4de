-- The latest snapshot per run day to keep; the others to drop.
WITH n AS (SELECT DISTINCT dbtable FROM run_manifest),
s AS (SELECT dbtable, try_strptime(regexp_extract(dbtable, '(\d{8}_\d{4})$', 1), '%Y%m%d_%H%M') AS stamp FROM n)
SELECT dbtable, stamp,
       CASE WHEN stamp IS NULL THEN 'unknown'
            WHEN row_number() OVER (PARTITION BY CAST(stamp AS DATE) ORDER BY stamp DESC, dbtable) = 1
                THEN 'keep'
            ELSE 'drop' END AS action
FROM s
