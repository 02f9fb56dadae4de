-- Every value a jurisdiction day had, with the period in which it held.
WITH d AS (
    SELECT DISTINCT * FROM daily_reports
    WHERE country_region = 'US' AND admin2 IS NOT NULL AND province_state IS NOT NULL
      AND try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) IS NOT NULL
),
k AS (
    SELECT lower(nfc_normalize(trim(admin2))) AS admin2, lower(nfc_normalize(trim(province_state))) AS province_state,
           make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS report_date,
           ingested_at, confirmed, deaths, recovered
    FROM d
),
rv AS (
    SELECT lower(nfc_normalize(trim(admin2))) AS admin2, lower(nfc_normalize(trim(province_state))) AS province_state,
           report_date, revised_at, revision_id, confirmed, deaths, recovered
    FROM report_revisions
    WHERE country_region = 'US' AND admin2 IS NOT NULL AND province_state IS NOT NULL
),
moments AS (
    SELECT admin2, province_state, report_date, ingested_at AS moment FROM k
    UNION
    SELECT admin2, province_state, report_date, revised_at FROM rv
),
base AS (
    SELECT m.admin2, m.province_state, m.report_date, m.moment,
           CAST(sum(k.confirmed) AS BIGINT) AS confirmed, CAST(sum(k.deaths) AS BIGINT) AS deaths,
           CAST(sum(k.recovered) AS BIGINT) AS recovered
    FROM moments m LEFT JOIN k USING (admin2, province_state, report_date)
    WHERE k.ingested_at IS NULL OR k.ingested_at <= m.moment
    GROUP BY ALL
),
all_base AS (
    SELECT m.*, b.confirmed, b.deaths, b.recovered
    FROM moments m LEFT JOIN base b USING (admin2, province_state, report_date, moment)
),
won AS (
    SELECT m.admin2, m.province_state, m.report_date, m.moment,
           arg_max(struct_pack(c := rv.confirmed, d := rv.deaths, r := rv.recovered), struct_pack(a := rv.revised_at, i := rv.revision_id)) AS w
    FROM moments m JOIN rv ON rv.admin2 = m.admin2 AND rv.province_state = m.province_state
                          AND rv.report_date = m.report_date AND rv.revised_at <= m.moment
    GROUP BY ALL
),
s AS (
    SELECT b.admin2, b.province_state, b.report_date, b.moment, coalesce(w.w.c, b.confirmed) AS confirmed,
           coalesce(w.w.d, b.deaths) AS deaths, coalesce(w.w.r, b.recovered) AS recovered
    FROM all_base b LEFT JOIN won w USING (admin2, province_state, report_date, moment)
),
c AS (
    SELECT *, row_number() OVER w = 1
              OR lag(confirmed) OVER w IS DISTINCT FROM confirmed
              OR lag(deaths) OVER w IS DISTINCT FROM deaths
              OR lag(recovered) OVER w IS DISTINCT FROM recovered AS begins
    FROM s WINDOW w AS (PARTITION BY admin2, province_state, report_date ORDER BY moment)
)
SELECT admin2, province_state, report_date, moment AS valid_from,
       lead(moment) OVER (PARTITION BY admin2, province_state, report_date ORDER BY moment) AS valid_to,
       confirmed, deaths, recovered
FROM c WHERE begins
