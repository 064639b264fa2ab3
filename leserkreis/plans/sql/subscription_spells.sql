-- Unbroken runs of days with a running contract, per customer; a contract that starts on the end date of another continues it.
WITH days AS (
    SELECT DISTINCT uid, org_name, CAST(start_dtz AT TIME ZONE 'UTC' AS DATE) AS s, CAST(end_dtz AT TIME ZONE 'UTC' AS DATE) AS e
    FROM ({{person_contract_rows}})
    WHERE CAST(start_dtz AT TIME ZONE 'UTC' AS DATE) < CAST(end_dtz AT TIME ZONE 'UTC' AS DATE)
), starts AS (
    -- A day begins a spell if a contract starts on it and none runs or ends there that started before.
    SELECT DISTINCT uid, org_name, s FROM days a
    WHERE NOT EXISTS (SELECT 1 FROM days b WHERE b.uid = a.uid AND b.org_name = a.org_name AND b.s < a.s AND b.e >= a.s)
), ends AS (
    SELECT DISTINCT uid, org_name, e FROM days a
    WHERE NOT EXISTS (SELECT 1 FROM days b WHERE b.uid = a.uid AND b.org_name = a.org_name AND b.s <= a.e AND b.e > a.e)
), spells AS (
    SELECT uid, org_name, s, (SELECT min(e) FROM ends WHERE ends.uid = starts.uid AND ends.org_name = starts.org_name AND e > s) AS e
    FROM starts
)
SELECT uid, org_name, CAST(row_number() OVER w AS INTEGER) AS spell, s AS start_date, e AS end_date,
       CAST(s - lag(e) OVER w AS INTEGER) AS gap_days
FROM spells WINDOW w AS (PARTITION BY uid, org_name ORDER BY s)
