-- Latest paid-content and e-paper usage per (uid, org_name) over all records, NULL org_name included.
SELECT uid, org_name,
       max(u.last_usage) FILTER (WHERE u.medium = 'pc') AS Letzte_Nutzung_PC,
       max(u.last_usage) FILTER (WHERE u.medium = 'ep') AS Letzte_Nutzung_EP
FROM (SELECT uid, org_name, unnest(product_usage) AS u FROM person)
WHERE u.medium IN ('pc', 'ep')
GROUP BY uid, org_name
