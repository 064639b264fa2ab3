-- Weighted share of readers among respondents like the active customers of a title group and district.
WITH cp AS (
{{customer_profile}}
), demo AS (
{{respondent_demographics}}
), reach AS (
{{title_reach}}
), people AS (
    SELECT d.X_lfd_ID, d.KGS_3 AS k, d.Geschlecht AS g, d.Altersklasse AS a, p.X_PGEW100 AS w
    FROM demo d JOIN print_reach p ON p.X_lfd_ID = d.X_lfd_ID WHERE p.X_PGEW100 > 0
), reads AS (
    SELECT DISTINCT replace(replace(Tageszeitung, '_11TA0850_inkl_IKZ', ''), '_01TA2000', '') AS t, X_lfd_ID FROM reach
), profiles AS (
    SELECT DISTINCT UID, Org_Name, NameTageszeitungStudie AS t, KGS3 AS k, Gender AS g, Altersklasse_Studie AS a
    FROM cp WHERE Status = 'aktiv' AND NameTageszeitungStudie IS NOT NULL AND KGS3 IS NOT NULL
      AND Gender IS NOT NULL AND Altersklasse_Studie IS NOT NULL
), cells AS (
    SELECT c.t, c.k, c.g, c.a, c.n AS c, sum(p.w) AS w, sum(p.w * p.w) AS w2,
           coalesce(sum(p.w) FILTER (WHERE r.t IS NOT NULL), 0) / sum(p.w) AS share
    FROM (SELECT t, k, g, a, count(*) AS n FROM profiles GROUP BY ALL) c
    LEFT JOIN people p ON p.k = c.k AND p.g = c.g AND p.a = c.a
    LEFT JOIN reads r ON r.X_lfd_ID = p.X_lfd_ID AND r.t = c.t
    GROUP BY c.t, c.k, c.g, c.a, c.n
), sums AS (
    SELECT t, k, CAST(sum(c) AS BIGINT) AS profiles, CAST(coalesce(sum(c) FILTER (WHERE w IS NOT NULL), 0) AS BIGINT) AS covered FROM cells GROUP BY t, k
), shares AS (
    SELECT s.t, s.k, s.profiles, s.covered, sum(c.c * c.share) / s.covered AS p, 1 / sum((c.c / s.covered) ** 2 / (c.w * c.w / c.w2)) AS n
    FROM sums s LEFT JOIN cells c ON c.t = s.t AND c.k = s.k AND c.w IS NOT NULL GROUP BY s.t, s.k, s.profiles, s.covered
), usual AS (
    SELECT s.t, s.k, sum(p.w) FILTER (WHERE r.t IS NOT NULL) / sum(p.w) AS u
    FROM sums s JOIN people p ON p.k = s.k LEFT JOIN reads r ON r.X_lfd_ID = p.X_lfd_ID AND r.t = s.t GROUP BY s.t, s.k
), bounds AS (
    SELECT *, (p + 1.96 ** 2 / (2 * n)) / (1 + 1.96 ** 2 / n) AS mid,
           1.96 * sqrt(greatest(p * (1 - p), 0) / n + 1.96 ** 2 / (4 * n * n)) / (1 + 1.96 ** 2 / n) AS half
    FROM shares
)
SELECT b.t AS NameTageszeitungStudie, b.k AS KGS3, profiles, covered, p AS reader_share, 100 * p / u AS penetration_index,
       100 * CASE WHEN p = 0 THEN 0 ELSE mid - half END / u AS index_low, 100 * (mid + half) / u AS index_high
FROM bounds b LEFT JOIN usual u ON u.t = b.t AND u.k = b.k
