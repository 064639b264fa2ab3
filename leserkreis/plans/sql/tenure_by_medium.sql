-- Tenure in days of active customers from their first contract start, per organisation and best code.
WITH c AS (
    SELECT uid, org_name, s.start_dtz, s.end_dtz,
           CASE s.medium WHEN 'print' THEN '1' WHEN 'ep' THEN '2' WHEN 'pc' THEN '3' ELSE '9' END AS code
    FROM (SELECT uid, org_name, unnest(sub) AS s FROM person
          WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner'))
), l AS (
    SELECT uid, org_name, max(end_dtz) AS max_end_dtz, min(start_dtz) AS first_start FROM c GROUP BY uid, org_name HAVING max(end_dtz) IS NOT NULL
), b AS (
    SELECT l.uid, l.org_name, l.max_end_dtz, l.first_start, min(c.code) AS AboTyp
    FROM c JOIN l ON c.uid = l.uid AND c.org_name = l.org_name AND c.end_dtz = l.max_end_dtz
    GROUP BY l.uid, l.org_name, l.max_end_dtz, l.first_start
), t AS (
    SELECT org_name, AboTyp, CAST(DATE '2026-06-30' - CAST(first_start AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS days
    FROM b
    WHERE CAST(max_end_dtz AT TIME ZONE 'UTC' AS DATE) > DATE '2026-06-30' AND first_start IS NOT NULL
)
SELECT org_name, AboTyp, count(*) AS customers, avg(days) AS avg_tenure_days, max(days) AS max_tenure_days
FROM t GROUP BY org_name, AboTyp
