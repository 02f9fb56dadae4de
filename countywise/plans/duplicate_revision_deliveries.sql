-- Corrections delivered more than once under different revision ids.
SELECT min(revision_id) AS keep_id,
       list_slice(list_sort(list(revision_id)), 2, count(*)) AS dropped_ids,
       count(*) AS copies
FROM report_revisions
GROUP BY fips, admin2, province_state, country_region, report_date, confirmed, deaths, recovered, revised_at, note
HAVING count(*) >= 2
