-- Contracts and spell of every matched customer on the day a survey was answered.
WITH spells AS ({{subscription_spells}}
), contracts AS ({{person_contract_rows}}
), pairs AS (
    SELECT DISTINCT m.response_id, m.uid, m.org_name, r.NPS, CAST(r.submitted_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM ({{survey_customer_match}}) m JOIN survey_responses r ON r.response_id = m.response_id
    WHERE trim(r.Kundennr) <> '' AND m.org_name NOT IN ('service_desk', 'post_partner')
), media AS (
    SELECT p.response_id, p.uid, p.org_name,
           min(CASE c.medium WHEN 'print' THEN 1 WHEN 'ep' THEN 2 WHEN 'pc' THEN 3 ELSE 4 END) AS code
    FROM pairs p JOIN contracts c ON c.uid = p.uid AND c.org_name = p.org_name
     AND CAST(c.start_dtz AT TIME ZONE 'UTC' AS DATE) <= p.day AND CAST(c.end_dtz AT TIME ZONE 'UTC' AS DATE) > p.day
    GROUP BY p.response_id, p.uid, p.org_name
)
SELECT p.response_id, p.uid, p.org_name, p.NPS,
       CASE m.code WHEN 1 THEN 'print' WHEN 2 THEN 'ep' WHEN 3 THEN 'pc' WHEN 4 THEN 'other' ELSE 'none' END AS medium_then,
       s.start_date AS subscribed_since, CASE WHEN s.end_date <= DATE '2026-06-30' THEN s.end_date END AS left_on
FROM pairs p
LEFT JOIN media m ON m.response_id = p.response_id AND m.uid = p.uid AND m.org_name = p.org_name
LEFT JOIN spells s ON s.uid = p.uid AND s.org_name = p.org_name AND s.start_date <= p.day AND s.end_date > p.day
