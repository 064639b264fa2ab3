-- Respondents and weight reading both titles of a pair of group titles at level 83.
WITH long AS (
    UNPIVOT (SELECT X_lfd_ID, X_PGEW100, COLUMNS('^pWTK_.*(NORDSTERN_Medien|Hafen_Abendpost|Hauptstadt_Morgenblatt)') FROM print_reach)
    ON COLUMNS('^pWTK_') INTO NAME col VALUE v
), r AS (SELECT X_lfd_ID, X_PGEW100, replace(col, 'pWTK_', '') AS t FROM long WHERE v >= 83)
SELECT a.t AS title_a, b.t AS title_b, count(*) AS both_readers, coalesce(sum(a.X_PGEW100), 0.0) AS weighted_both
FROM r a JOIN r b ON a.X_lfd_ID = b.X_lfd_ID AND a.t < b.t
GROUP BY a.t, b.t
