-- Normalised customer numbers held by more than one canonical customer.
WITH n AS (
    SELECT DISTINCT right('00' || r.address, 10) AS gp_norm, uid, org_name
    FROM (SELECT uid, org_name, unnest(reference) AS r FROM person WHERE uid = master_uid)
    WHERE r.system = 'erp_msd' AND r.reference = 'gp_nummer' AND r.address IS NOT NULL AND r.address <> ''
)
SELECT gp_norm, count(*) AS customers, list_sort(list_distinct(list(uid))) AS uids
FROM n GROUP BY gp_norm HAVING count(*) > 1
