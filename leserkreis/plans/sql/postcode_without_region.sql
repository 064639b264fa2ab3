-- Postcodes of private customers with no or several postcode lookup rows.
WITH a AS (
    SELECT DISTINCT uid, org_name, postal_address.residential_unit.postcode AS PLZ FROM person
    WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner')
      AND postal_address.residential_unit.id IS NOT NULL AND postal_address.recipient.company IS NULL
), r AS (SELECT PLZ, count(*) AS n FROM postcode_regions GROUP BY PLZ)
SELECT a.PLZ AS postcode, count(*) AS customers, CASE WHEN coalesce(r.n, 0) = 0 THEN 'missing' ELSE 'ambiguous' END AS reason
FROM a LEFT JOIN r ON a.PLZ = r.PLZ
WHERE coalesce(r.n, 0) <> 1
GROUP BY a.PLZ, r.n
