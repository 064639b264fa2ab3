-- One row per contract element of canonical records of the kept organisations.
SELECT uid, master_uid, org_name, s.start_dtz, s.end_dtz, s.medium, s.title, s.role
FROM (
    SELECT uid, master_uid, org_name, unnest(sub) AS s
    FROM person
    WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner')
)
