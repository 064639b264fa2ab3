-- Each survey row with every canonical customer whose normalised number equals its normalised typed number.
WITH n AS (
    SELECT DISTINCT uid, org_name, r.address
    FROM (SELECT uid, org_name, unnest(reference) AS r FROM person WHERE uid = master_uid)
    WHERE r.system = 'erp_msd' AND r.reference = 'gp_nummer'
)
SELECT s.response_id, s.Kundennr,
       CASE WHEN s.Kundennr = '' THEN '' ELSE right('00' || replace(s.Kundennr, ' ', ''), 10) END AS GP_Nummer,
       n.uid, n.org_name
FROM survey_responses s
LEFT JOIN n ON right('00' || replace(s.Kundennr, ' ', ''), 10) = right('00' || n.address, 10)
