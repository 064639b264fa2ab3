-- Contracts ending at the latest non-NULL end date of their (uid, org_name), ties and repeats kept.
WITH c AS (
    SELECT uid, org_name, s.start_dtz, s.end_dtz, s.medium, s.title, s.role
    FROM (SELECT uid, org_name, unnest(sub) AS s FROM person
          WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner'))
), l AS (
    SELECT uid, org_name, max(end_dtz) AS max_end_dtz FROM c GROUP BY uid, org_name
)
SELECT c.uid, c.org_name, l.max_end_dtz, c.start_dtz, c.end_dtz, c.medium, c.title, c.role
FROM c JOIN l ON c.uid = l.uid AND c.org_name = l.org_name AND c.end_dtz = l.max_end_dtz
