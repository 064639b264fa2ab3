-- Responses and customers with an empty customer number, and the pairs they form.
WITH s AS (SELECT count(*) AS n FROM survey_responses WHERE Kundennr = ''),
     c AS (SELECT count(*) AS n FROM (
             SELECT DISTINCT uid, org_name
             FROM (SELECT uid, org_name, unnest(reference) AS r FROM person WHERE uid = master_uid)
             WHERE r.system = 'erp_msd' AND r.reference = 'gp_nummer' AND r.address = ''))
SELECT s.n AS empty_survey_responses, c.n AS empty_reference_customers, s.n * c.n AS spurious_pairs FROM s, c
