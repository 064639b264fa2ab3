-- All group titles, long, of respondents with some group title value of at least 42.
WITH long AS (
    SELECT * FROM (SELECT X_lfd_ID, X_PGEW100, U_GG_FastCoverage,
               COLUMNS('^pWTK_.*(NORDSTERN_Medien|Hafen_Abendpost|Hauptstadt_Morgenblatt)')
        FROM print_reach) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^pWTK_')))
), kept AS (SELECT DISTINCT X_lfd_ID FROM long WHERE v >= 42)
SELECT X_lfd_ID, X_PGEW100, U_GG_FastCoverage, replace(col, 'pWTK_', '') AS Tageszeitung, v AS value_pWTK
FROM long WHERE X_lfd_ID IN (SELECT X_lfd_ID FROM kept)
