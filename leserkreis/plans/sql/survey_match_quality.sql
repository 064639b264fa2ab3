-- Per UTC submission day over distinct responses: empty numbers, and matches to no, one or several customers.
WITH n AS (
    SELECT DISTINCT uid, org_name, right('00' || r.address, 10) AS k
    FROM (SELECT uid, org_name, unnest(reference) AS r FROM person WHERE uid = master_uid)
    WHERE r.system = 'erp_msd' AND r.reference = 'gp_nummer'
), per_key AS (SELECT k, count(*) AS c FROM (SELECT DISTINCT k, uid, org_name FROM n) GROUP BY k),
   s AS (SELECT DISTINCT ON (response_id) response_id, Kundennr, submitted_at FROM survey_responses),
   m AS (SELECT s.*, coalesce(per_key.c, 0) AS c FROM s LEFT JOIN per_key ON per_key.k = right('00' || replace(s.Kundennr, ' ', ''), 10))
SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS submit_date, count(*) AS responses,
       count(*) FILTER (WHERE Kundennr IS NULL OR Kundennr = '') AS empty_number,
       count(*) FILTER (WHERE NOT (Kundennr IS NULL OR Kundennr = '') AND c = 0) AS unmatched,
       count(*) FILTER (WHERE NOT (Kundennr IS NULL OR Kundennr = '') AND c = 1) AS one_customer,
       count(*) FILTER (WHERE NOT (Kundennr IS NULL OR Kundennr = '') AND c > 1) AS several_customers
FROM m GROUP BY 1
