-- Active customers against weighted distinct study readers per title group and 3-digit district.
WITH cp AS (
{{customer_profile}}
), reach AS (
{{title_reach}}
), readers AS (
    SELECT t, k, sum(X_PGEW100) AS w FROM (
        SELECT DISTINCT replace(replace(Tageszeitung, '_11TA0850_inkl_IKZ', ''), '_01TA2000', '') AS t, KGS_3 AS k, X_lfd_ID, X_PGEW100 FROM reach)
    GROUP BY t, k
), cust AS (
    SELECT NameTageszeitungStudie, KGS3, count(DISTINCT UID) FILTER (WHERE Status = 'aktiv') AS active_customers
    FROM cp WHERE NameTageszeitungStudie IS NOT NULL AND KGS3 IS NOT NULL GROUP BY ALL
)
SELECT c.NameTageszeitungStudie, c.KGS3, c.active_customers, coalesce(r.w, 0.0) AS weighted_readers
FROM cust c LEFT JOIN readers r ON r.t = c.NameTageszeitungStudie AND r.k = c.KGS3
