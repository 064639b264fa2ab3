-- Normalised first names of private customers lacking a birth-year or a female/male gender match.
WITH a AS (
    SELECT DISTINCT lower(regexp_replace(postal_address.recipient.first_name, '^\s+|\s+$', '', 'g')) AS n, uid, org_name
    FROM person
    WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner')
      AND postal_address.residential_unit.id IS NOT NULL AND postal_address.recipient.company IS NULL
      AND postal_address.recipient.first_name IS NOT NULL
), y AS (SELECT DISTINCT lower(regexp_replace(Vorname, '^\s+|\s+$', '', 'g')) AS n FROM name_birth_years),
   g AS (SELECT DISTINCT lower(regexp_replace(Vorname, '^\s+|\s+$', '', 'g')) AS n FROM name_genders WHERE Geschlecht IN ('weiblich', 'männlich'))
SELECT a.n AS name_norm, count(*) AS customers, y.n IS NOT NULL AS in_birth_years, g.n IS NOT NULL AS in_genders
FROM a LEFT JOIN y ON a.n = y.n LEFT JOIN g ON a.n = g.n
WHERE y.n IS NULL OR g.n IS NULL
GROUP BY a.n, y.n, g.n
