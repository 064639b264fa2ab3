-- Active keys whose latest contracts all start after 2026-06-30 or have no start.
WITH c AS (
    SELECT uid, org_name, s.start_dtz, s.end_dtz
    FROM (SELECT uid, org_name, unnest(sub) AS s FROM person
          WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner'))
), l AS (
    SELECT uid, org_name, max(end_dtz) AS max_end_dtz FROM c GROUP BY uid, org_name HAVING max(end_dtz) IS NOT NULL
)
SELECT l.uid, l.org_name, l.max_end_dtz, min(c.start_dtz) AS first_latest_start
FROM c JOIN l ON c.uid = l.uid AND c.org_name = l.org_name AND c.end_dtz = l.max_end_dtz
WHERE CAST(l.max_end_dtz AT TIME ZONE 'UTC' AS DATE) > DATE '2026-06-30'
GROUP BY l.uid, l.org_name, l.max_end_dtz
HAVING count(*) FILTER (WHERE c.start_dtz IS NOT NULL AND CAST(c.start_dtz AT TIME ZONE 'UTC' AS DATE) <= DATE '2026-06-30') = 0
