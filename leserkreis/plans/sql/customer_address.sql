-- Flat private address per canonical person row of the kept organisations.
SELECT uid, org_name,
       postal_address.residential_unit.street AS Strasse,
       postal_address.residential_unit.house_number AS Hausnummer,
       postal_address.residential_unit.postcode AS PLZ,
       postal_address.residential_unit.town AS Stadt,
       postal_address.residential_unit.country AS Land,
       postal_address.recipient.first_name AS Vorname,
       postal_address.recipient.last_name AS Name,
       postal_address.recipient.salutation AS Anrede_GP
FROM person
WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner')
  AND postal_address.residential_unit.id IS NOT NULL AND postal_address.recipient.company IS NULL
