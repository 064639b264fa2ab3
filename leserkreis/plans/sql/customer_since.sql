-- First start in the best medium (NULL for code 9 or no latest end) and first start ever, per key.
WITH c AS (
    SELECT uid, org_name, s.start_dtz, s.end_dtz, s.medium,
           CASE s.medium WHEN 'print' THEN '1' WHEN 'ep' THEN '2' WHEN 'pc' THEN '3' ELSE '9' END AS code
    FROM (SELECT uid, org_name, unnest(sub) AS s FROM person
          WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner'))
), l AS (
    SELECT uid, org_name, max(end_dtz) AS max_end_dtz FROM c GROUP BY uid, org_name
), b AS (
    SELECT c.uid, c.org_name, min(c.code) AS best
    FROM c JOIN l ON c.uid = l.uid AND c.org_name = l.org_name AND c.end_dtz = l.max_end_dtz
    GROUP BY c.uid, c.org_name
)
SELECT c.uid, c.org_name,
       min(c.start_dtz) FILTER (WHERE c.medium = CASE b.best WHEN '1' THEN 'print' WHEN '2' THEN 'ep' WHEN '3' THEN 'pc' END) AS Kundin_Seit_Medium,
       min(c.start_dtz) AS Kundin_Seit_Erstabo
FROM c LEFT JOIN b ON c.uid = b.uid AND c.org_name = b.org_name
GROUP BY c.uid, c.org_name
