-- Respondents per group title at level 83 and 42, and whether the title needs the lower level.
WITH long AS (
    SELECT * FROM (SELECT X_lfd_ID, COLUMNS('^pWTK_.*(NORDSTERN_Medien|Hafen_Abendpost|Hauptstadt_Morgenblatt)') FROM print_reach) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^pWTK_')))
)
SELECT replace(col, 'pWTK_', '') AS Tageszeitung,
       count(DISTINCT X_lfd_ID) FILTER (WHERE v >= 83) AS readers_83,
       count(DISTINCT X_lfd_ID) FILTER (WHERE v >= 42) AS readers_42,
       count(DISTINCT X_lfd_ID) FILTER (WHERE v >= 83) BETWEEN 1 AND 99 AS small
FROM long GROUP BY col
