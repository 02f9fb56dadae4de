-- New infections of seven days against those that the cases before each day made likely.
WITH d AS (
    SELECT DISTINCT * FROM daily_reports
    WHERE country_region = 'US' AND admin2 IS NOT NULL AND province_state IS NOT NULL
      AND try(make_date(try_cast(year AS INTEGER), try_cast(month AS INTEGER), try_cast(day AS INTEGER))) IS NOT NULL
),
k AS (
    SELECT lower(nfc_normalize(trim(admin2))) AS admin2, lower(nfc_normalize(trim(province_state))) AS province_state,
           make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS report_date,
           sub_area, ingested_at, confirmed
    FROM d
),
latest AS (
    SELECT * FROM k
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY admin2, province_state, report_date, sub_area)
),
t AS (
    SELECT admin2, province_state, report_date, sum(confirmed) AS total
    FROM latest GROUP BY ALL HAVING total IS NOT NULL
),
n AS (
    SELECT *, coalesce(greatest(total - lag(total) OVER (PARTITION BY admin2, province_state ORDER BY report_date), 0), 0) AS new
    FROM t
),
w AS (
    SELECT s, pow(s, 1.6) * exp(-0.56 * s) / (SELECT sum(pow(x, 1.6) * exp(-0.56 * x)) FROM range(1, 21) r(x)) AS w
    FROM range(1, 21) q(s)
),
-- what the cases of each day make likely on later days
pushed AS (
    SELECT n.admin2, n.province_state, CAST(n.report_date + CAST(w.s AS INTEGER) AS DATE) AS day, sum(w.w * n.new) AS p
    FROM n CROSS JOIN w GROUP BY ALL
),
caught AS (
    SELECT a.admin2, a.province_state, a.report_date, CAST(sum(b.new) AS BIGINT) AS infections
    FROM n a JOIN n b ON a.admin2 = b.admin2 AND a.province_state = b.province_state
                     AND b.report_date BETWEEN a.report_date - 6 AND a.report_date
    GROUP BY ALL
),
pressed AS (
    SELECT n.admin2, n.province_state, n.report_date, coalesce(sum(u.p), 0) AS pressure
    FROM n LEFT JOIN pushed u ON u.admin2 = n.admin2 AND u.province_state = n.province_state
                             AND u.day BETWEEN n.report_date - 6 AND n.report_date
    GROUP BY ALL
)
SELECT admin2, province_state, report_date, infections, pressure,
       CASE WHEN pressure <> 0 THEN infections / pressure END AS r
FROM caught JOIN pressed USING (admin2, province_state, report_date)
