-- Customers linked by full name together with an e-mail or a postal address, and their groups.
WITH RECURSIVE people AS (
    SELECT uid, reference, p.recipient.first_name AS f, p.recipient.last_name AS l, p.residential_unit.postcode AS c,
           p.residential_unit.street AS s, p.residential_unit.house_number AS h
    FROM (SELECT uid, reference, postal_address AS p FROM person WHERE uid = master_uid)
), raw AS (
    SELECT uid, [f, l, c, s, h] AS parts FROM people
    UNION ALL
    SELECT uid, [f, l, r.address] FROM (SELECT uid, f, l, unnest(reference) AS r FROM people) WHERE r.reference = 'email'
), keys AS (
    SELECT DISTINCT uid, parts
    FROM (SELECT uid, list_transform(parts, lambda x: nullif(nfc_normalize(lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), '')) AS parts FROM raw)
    WHERE len(list_filter(parts, lambda x: x IS NULL)) = 0
), links AS (
    SELECT DISTINCT a.uid AS a, b.uid AS b FROM keys a JOIN keys b ON a.parts = b.parts WHERE a.uid <> b.uid
), reach AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
), groups AS (
    SELECT a AS uid, least(a, min(b)) AS group_id FROM reach GROUP BY a
)
SELECT uid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
