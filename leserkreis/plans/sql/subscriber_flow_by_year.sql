-- Customers by their best medium on 1 January of a year and a year later.
WITH contracts AS (
    SELECT uid, org_name, CAST(c.start_dtz AS DATE) AS a, CAST(c.end_dtz AS DATE) AS b,
           CASE c.medium WHEN 'print' THEN 1 WHEN 'ep' THEN 2 WHEN 'pc' THEN 3 ELSE 4 END AS code
    FROM (SELECT uid, org_name, unnest(sub) AS c FROM person
          WHERE uid = master_uid AND org_name NOT IN ('service_desk', 'post_partner'))
), days AS (
    SELECT y, make_date(y, 1, 1) AS d
    FROM (SELECT unnest(range((SELECT CAST(min(year(a)) AS BIGINT) FROM contracts), 2027)) AS y)
), state AS (
    SELECT uid, org_name, y, min(code) AS code FROM contracts JOIN days ON a <= d AND b > d GROUP BY ALL
), pairs AS (
    SELECT coalesce(f.org_name, t.org_name) AS org_name, coalesce(f.y, t.y - 1) AS year, f.code AS f, t.code AS t
    FROM state f FULL JOIN state t ON f.uid = t.uid AND f.org_name = t.org_name AND t.y = f.y + 1
)
SELECT org_name, CAST(year AS INTEGER) AS year, coalesce(['print', 'ep', 'pc', 'other'][f], 'none') AS from_medium,
       coalesce(['print', 'ep', 'pc', 'other'][t], 'none') AS to_medium, count(*) AS customers
FROM pairs WHERE year <= 2025 GROUP BY ALL
