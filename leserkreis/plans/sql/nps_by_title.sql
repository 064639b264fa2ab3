-- Net promoter score per matched title; each (response, title) once.
WITH d AS (
WITH rows AS (
    SELECT * FROM person WHERE uid = master_uid AND org_name IS NOT NULL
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
), usage AS (
    SELECT uid, org_name,
           max(u.last_usage) FILTER (WHERE u.medium = 'pc') AS pc,
           max(u.last_usage) FILTER (WHERE u.medium = 'ep') AS ep
    FROM (SELECT uid, org_name, unnest(product_usage) AS u FROM person)
    GROUP BY uid, org_name
), addr AS (
    SELECT DISTINCT uid, org_name,
           postal_address.recipient.salutation AS Anrede_GP, postal_address.recipient.first_name AS Vorname,
           postal_address.recipient.last_name AS Name, postal_address.residential_unit.street AS Strasse,
           postal_address.residential_unit.house_number AS Hausnummer, postal_address.residential_unit.postcode AS PLZ,
           postal_address.residential_unit.town AS Stadt, postal_address.residential_unit.country AS Land
    FROM rows
    WHERE postal_address.residential_unit.id IS NOT NULL AND postal_address.recipient.company IS NULL
), prof AS (
SELECT core.uid AS k_uid, CAST(core.uid AS VARCHAR) AS UID, core.org_name AS Org_Name, core.Titel, core.medium AS Medium, core.Role,
       CASE WHEN CAST(core.max_end_dtz AT TIME ZONE 'UTC' AS DATE) > DATE '2026-06-30' THEN 'aktiv' ELSE 'inaktiv' END AS Status,
       a.Anrede_GP, a.Vorname, a.Name, a.Strasse, a.Hausnummer, a.PLZ, a.Stadt, a.Land,
       since.med AS Kundin_Seit_Medium, since.ever AS Kundin_Seit_Erstabo,
       usage.pc AS Letzte_Nutzung_PC, usage.ep AS Letzte_Nutzung_EP
FROM core
LEFT JOIN addr a ON core.uid = a.uid AND core.org_name = a.org_name
LEFT JOIN since ON core.uid = since.uid AND core.org_name = since.org_name
LEFT JOIN usage ON core.uid = usage.uid AND core.org_name = usage.org_name
), nums AS (
    SELECT DISTINCT uid, org_name, r.address
    FROM (SELECT uid, org_name, unnest(reference) AS r FROM person WHERE uid = master_uid)
    WHERE r.system = 'erp_msd' AND r.reference = 'gp_nummer'
)
SELECT s.response_id, p.UID, p.Org_Name, p.Titel, p.Medium, p.Role, p.Status, p.Anrede_GP, p.Vorname, p.Name, p.Strasse, p.Hausnummer,
       p.PLZ, p.Stadt, p.Land, p.Kundin_Seit_Medium, p.Kundin_Seit_Erstabo, p.Letzte_Nutzung_PC, p.Letzte_Nutzung_EP,
       CASE WHEN s.Kundennr = '' THEN '' ELSE right('00' || replace(s.Kundennr, ' ', ''), 10) END AS GP_Nummer,
       CAST(s."NPS" AS VARCHAR) AS "NPS",
       s."NPS_POS_ZUS",
       s."NPS_NEG_ZUS",
       CAST(s."SEX" AS VARCHAR) AS "SEX",
       CAST(s."ALTER" AS VARCHAR) AS "ALTER",
       CAST(s."KINDER_HH_01" AS VARCHAR) AS "KINDER_HH_01",
       CAST(s."KINDER_HH_02" AS VARCHAR) AS "KINDER_HH_02",
       CAST(s."KINDER_HH_03" AS VARCHAR) AS "KINDER_HH_03",
       CAST(s."KINDER_HH_04" AS VARCHAR) AS "KINDER_HH_04",
       CAST(s."KINDER_HH_99" AS VARCHAR) AS "KINDER_HH_99",
       CAST(s."BEW_GES" AS VARCHAR) AS "BEW_GES",
       CAST(s."BEW_ASP_01" AS VARCHAR) AS "BEW_ASP_01",
       CAST(s."BEW_ASP_06" AS VARCHAR) AS "BEW_ASP_06",
       CAST(s."BEW_ASP_08" AS VARCHAR) AS "BEW_ASP_08",
       CAST(s."BEW_ASP_09" AS VARCHAR) AS "BEW_ASP_09",
       CAST(s."BEW_ASP_10" AS VARCHAR) AS "BEW_ASP_10",
       CAST(s."BEW_ASP_11" AS VARCHAR) AS "BEW_ASP_11",
       CAST(s."BEW_ASP_12" AS VARCHAR) AS "BEW_ASP_12",
       CAST(s."BEW_ASP_04" AS VARCHAR) AS "BEW_ASP_04",
       CAST(s."BEW_ASP_14" AS VARCHAR) AS "BEW_ASP_14",
       CAST(s."ABO_VERL" AS VARCHAR) AS "ABO_VERL",
       CAST(s."ABO_VERL_ZUS" AS VARCHAR) AS "ABO_VERL_ZUS",
       CAST(s."KANAL_WUNSCH_01" AS VARCHAR) AS "KANAL_WUNSCH_01",
       CAST(s."KANAL_WUNSCH_02" AS VARCHAR) AS "KANAL_WUNSCH_02",
       CAST(s."KANAL_WUNSCH_03" AS VARCHAR) AS "KANAL_WUNSCH_03",
       CAST(s."KANAL_WUNSCH_04" AS VARCHAR) AS "KANAL_WUNSCH_04",
       CAST(s."KANAL_WUNSCH_05" AS VARCHAR) AS "KANAL_WUNSCH_05",
       CAST(s."KANAL_WUNSCH_06" AS VARCHAR) AS "KANAL_WUNSCH_06",
       CAST(s."KANAL_WUNSCH_07" AS VARCHAR) AS "KANAL_WUNSCH_07",
       CAST(s."KANAL_WUNSCH_08" AS VARCHAR) AS "KANAL_WUNSCH_08",
       CAST(s."KANAL_WUNSCH_99" AS VARCHAR) AS "KANAL_WUNSCH_99",
       CAST(s."KANAL_WUNSCH_ZUS" AS VARCHAR) AS "KANAL_WUNSCH_ZUS",
       ak.AK_SURVEYS AS ALTERSKLASSE
FROM survey_responses s
LEFT JOIN nums ON right('00' || replace(s.Kundennr, ' ', ''), 10) = right('00' || nums.address, 10)
LEFT JOIN prof p ON p.k_uid = nums.uid AND p.Org_Name = nums.org_name
LEFT JOIN age_classes ak ON ak."ALTER" = CAST(s."ALTER" AS VARCHAR)
), x AS (SELECT DISTINCT response_id, Titel, CAST(NPS AS INTEGER) AS v FROM d WHERE NPS IS NOT NULL)
SELECT Titel, count(*) AS responses, count(*) FILTER (WHERE v >= 9) AS promoters, count(*) FILTER (WHERE v <= 6) AS detractors,
       100.0 * (count(*) FILTER (WHERE v >= 9) - count(*) FILTER (WHERE v <= 6)) / count(*) AS nps
FROM x GROUP BY Titel
