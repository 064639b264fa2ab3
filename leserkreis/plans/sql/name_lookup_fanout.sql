-- Normalised first names with more than one (birth year, gender) pair.
WITH y AS (SELECT lower(regexp_replace(Vorname, '^\s+|\s+$', '', 'g')) AS n, count(*) AS birth_years FROM name_birth_years GROUP BY 1),
     g AS (SELECT lower(regexp_replace(Vorname, '^\s+|\s+$', '', 'g')) AS n, count(*) AS genders FROM name_genders
           WHERE Geschlecht IN ('weiblich', 'männlich') GROUP BY 1)
SELECT y.n AS name_norm, y.birth_years, g.genders, y.birth_years * g.genders AS pairs
FROM y JOIN g ON y.n = g.n WHERE y.birth_years * g.genders > 1
