-- E-mail addresses of customers with a running contract for an allowed organisation and title, each once.
WITH allowed AS (
    SELECT * FROM person
    WHERE uid = master_uid
      AND org_name IN ('ruhr_medien', 'spree_medien', 'hafen_verlag', 'harz_medien', 'thue_medien', 'elbe_medien')
), running AS (
    SELECT DISTINCT uid, org_name
    FROM (SELECT uid, org_name, unnest(sub) AS c FROM allowed)
    WHERE c.title IN (SELECT Titel FROM title_regions)
      AND CAST(c.start_dtz AS DATE) <= DATE '2026-06-30' AND CAST(c.end_dtz AS DATE) > DATE '2026-06-30'
), emails AS (
    SELECT uid, org_name, lower(regexp_replace(r.address, '^\s+|\s+$', '', 'g')) AS email
    FROM (SELECT uid, org_name, unnest(reference) AS r FROM allowed)
    WHERE r.reference = 'email'
)
SELECT email, min(uid) AS uid, count(DISTINCT uid) AS customers
FROM emails JOIN running USING (uid, org_name)
WHERE email <> ''
GROUP BY email
