-- Missing ends, open-end sentinels and future starts per organisation and medium.
SELECT org_name, s.medium AS medium, count(*) AS contracts,
       count(*) FILTER (WHERE s.end_dtz IS NULL) AS no_end,
       count(*) FILTER (WHERE CAST(s.end_dtz AT TIME ZONE 'UTC' AS DATE) = DATE '9999-12-30') AS open_9999,
       count(*) FILTER (WHERE CAST(s.end_dtz AT TIME ZONE 'UTC' AS DATE) = DATE '2099-12-31') AS open_2099,
       count(*) FILTER (WHERE CAST(s.start_dtz AT TIME ZONE 'UTC' AS DATE) > DATE '2026-06-30') AS future_start
FROM (SELECT org_name, unnest(sub) AS s FROM person
      WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner'))
GROUP BY org_name, s.medium
