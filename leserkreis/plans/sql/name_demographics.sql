-- Every birth-year row paired with every female/male gender row of the same normalised first name.
SELECT b.Vorname, b.Geburtsjahr, CAST(2026 - b.Geburtsjahr AS INTEGER) AS Alter, g.Geschlecht AS Gender
FROM name_birth_years b
JOIN name_genders g
  ON lower(regexp_replace(b.Vorname, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(g.Vorname, '^\s+|\s+$', '', 'g'))
WHERE g.Geschlecht IN ('weiblich', 'männlich')
