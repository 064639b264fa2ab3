-- Latest end date, least medium code among contracts ending then, and status on 2026-06-30.
WITH c AS (
    SELECT uid, org_name, s.end_dtz,
           CASE s.medium WHEN 'print' THEN '1' WHEN 'ep' THEN '2' WHEN 'pc' THEN '3' ELSE '9' END AS code
    FROM (SELECT uid, org_name, unnest(sub) AS s FROM person
          WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner'))
), l AS (
    SELECT uid, org_name, max(end_dtz) AS max_end_dtz FROM c GROUP BY uid, org_name HAVING max(end_dtz) IS NOT NULL
)
SELECT l.uid, l.org_name, l.max_end_dtz, min(c.code) AS AboTyp,
       CASE WHEN CAST(l.max_end_dtz AT TIME ZONE 'UTC' AS DATE) > DATE '2026-06-30' THEN 'aktiv' ELSE 'inaktiv' END AS Status
FROM c JOIN l ON c.uid = l.uid AND c.org_name = l.org_name AND c.end_dtz = l.max_end_dtz
GROUP BY l.uid, l.org_name, l.max_end_dtz
