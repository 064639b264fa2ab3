-- Basic profile repeated per first-name candidate and postcode region row, with study age class.
WITH rows AS (
    SELECT * FROM person WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner')
), c AS (
    SELECT uid, org_name, s.start_dtz, s.end_dtz, s.medium, s.title, s.role,
           CASE s.medium WHEN 'print' THEN '1' WHEN 'ep' THEN '2' WHEN 'pc' THEN '3' ELSE '9' END AS code
    FROM (SELECT uid, org_name, unnest(sub) AS s FROM rows)
), l AS (
    SELECT uid, org_name, max(end_dtz) AS max_end_dtz FROM c GROUP BY uid, org_name HAVING max(end_dtz) IS NOT NULL
), b AS (
    SELECT c.uid, c.org_name, l.max_end_dtz, min(c.code) AS best
    FROM c JOIN l ON c.uid = l.uid AND c.org_name = l.org_name AND c.end_dtz = l.max_end_dtz
    GROUP BY c.uid, c.org_name, l.max_end_dtz
), since AS (
    SELECT c.uid, c.org_name,
           min(c.start_dtz) FILTER (WHERE c.medium = CASE b.best WHEN '1' THEN 'print' WHEN '2' THEN 'ep' WHEN '3' THEN 'pc' END) AS med,
           min(c.start_dtz) AS ever
    FROM c JOIN b ON c.uid = b.uid AND c.org_name = b.org_name
    GROUP BY c.uid, c.org_name
), core AS (
    SELECT c.uid, c.org_name, c.medium, max(c.title) AS Titel, max(c.role) AS Role, b.max_end_dtz
    FROM c JOIN b ON c.uid = b.uid AND c.org_name = b.org_name AND c.end_dtz = b.max_end_dtz AND c.code = b.best
    GROUP BY c.uid, c.org_name, c.medium, b.max_end_dtz
), addr AS (
    SELECT DISTINCT uid, org_name,
           postal_address.recipient.salutation AS Anrede_GP, postal_address.recipient.first_name AS Vorname,
           postal_address.recipient.last_name AS Name, postal_address.residential_unit.street AS Strasse,
           postal_address.residential_unit.house_number AS Hausnummer, postal_address.residential_unit.postcode AS PLZ,
           postal_address.residential_unit.town AS Stadt, postal_address.residential_unit.country AS Land
    FROM rows
    WHERE postal_address.residential_unit.id IS NOT NULL AND postal_address.recipient.company IS NULL
), basic AS (
SELECT CAST(core.uid AS VARCHAR) AS UID, core.org_name AS Org_Name, core.Titel, core.medium AS Medium, core.Role,
       CASE WHEN CAST(core.max_end_dtz AT TIME ZONE 'UTC' AS DATE) > DATE '2026-06-30' THEN 'aktiv' ELSE 'inaktiv' END AS Status,
       a.Anrede_GP, a.Vorname, a.Name, a.Strasse, a.Hausnummer, a.PLZ, a.Stadt, a.Land,
       since.med AS Kundin_Seit_Medium, since.ever AS Kundin_Seit_Erstabo,
       tr.NameTageszeitung, tr.NameTageszeitungStudie
FROM core
LEFT JOIN addr a ON core.uid = a.uid AND core.org_name = a.org_name
LEFT JOIN since ON core.uid = since.uid AND core.org_name = since.org_name
LEFT JOIN title_regions tr ON tr.Titel = core.Titel
WHERE core.Titel NOT IN ('kind', 'rs')
), names AS (
    SELECT lower(regexp_replace(b.Vorname, '^\s+|\s+$', '', 'g')) AS n, CAST(2026 - b.Geburtsjahr AS INTEGER) AS Alter, g.Geschlecht AS Gender
    FROM name_birth_years b
    JOIN name_genders g
      ON lower(regexp_replace(b.Vorname, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(g.Vorname, '^\s+|\s+$', '', 'g'))
    WHERE g.Geschlecht IN ('weiblich', 'männlich')
)
SELECT basic.*, names.Gender, names.Alter, pr.KGS, pr.KGS5, pr.KGS3,
       CASE WHEN names.Alter < 30 THEN 'Unter 30' WHEN names.Alter < 40 THEN '30-40' WHEN names.Alter < 50 THEN '40-50'
            WHEN names.Alter < 60 THEN '50-60' WHEN names.Alter < 70 THEN '60-70' WHEN names.Alter < 80 THEN '70-80'
            WHEN names.Alter >= 80 THEN 'Über 80' END AS Altersklasse_Studie
FROM basic
LEFT JOIN names ON names.n = lower(regexp_replace(basic.Vorname, '^\s+|\s+$', '', 'g'))
LEFT JOIN postcode_regions pr ON pr.PLZ = basic.PLZ
