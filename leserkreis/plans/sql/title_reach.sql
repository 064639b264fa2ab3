-- Group-title reader rows with the adaptive threshold (83, fallback 42 for titles with 1-99 readers),
-- respondent answers from the basis and derived regional keys, age class and gender.
WITH long AS (
    SELECT * FROM (SELECT X_lfd_ID, X_PGEW100, U_GG_FastCoverage,
               COLUMNS('^pWTK_.*(NORDSTERN_Medien|Hafen_Abendpost|Hauptstadt_Morgenblatt)')
        FROM print_reach) UNPIVOT INCLUDE NULLS (Wert FOR col IN (COLUMNS('^pWTK_')))
), n AS (
    SELECT col, count(DISTINCT X_lfd_ID) FILTER (WHERE Wert >= 83) AS n83 FROM long GROUP BY col
), kept AS (
    SELECT long.* FROM long JOIN n USING (col) WHERE Wert >= 83 OR (n83 BETWEEN 1 AND 99 AND Wert >= 42)
), j AS (
    SELECT k.*, b.X_HHGEW100, b.S_GKZ_5, b.S_Geschlecht, b.S_Alter, b.C_Ortsgr_BIK,
           CASE WHEN length(CAST(b.S_GKZ_5 AS VARCHAR)) = 4 THEN '0' || CAST(b.S_GKZ_5 AS VARCHAR) ELSE CAST(b.S_GKZ_5 AS VARCHAR) END AS k5
    FROM kept k LEFT JOIN study_basis b ON b.X_lfd_ID = k.X_lfd_ID
)
SELECT X_lfd_ID, X_PGEW100, U_GG_FastCoverage,
       replace(replace(replace(replace(replace(col, 'pWTK_', ''), '_GA', ''), '_11TA0850_GA_inkl_IKZ', ''), '_Ztg_BZ_Region', ''), '_01TA2000_GA', '') AS Tageszeitung,
       Wert, X_HHGEW100, S_GKZ_5, S_Geschlecht, S_Alter, C_Ortsgr_BIK, k5 AS KGS_5, substr(k5, 1, 3) AS KGS_3,
       CASE WHEN S_Alter < 0 THEN NULL WHEN S_Alter < 30 THEN 'Unter 30' WHEN S_Alter < 40 THEN '30-40'
            WHEN S_Alter < 50 THEN '40-50' WHEN S_Alter < 60 THEN '50-60' WHEN S_Alter < 70 THEN '60-70'
            WHEN S_Alter < 80 THEN '70-80' WHEN S_Alter >= 80 THEN 'Über 80' END AS Altersklasse,
       CASE S_Geschlecht WHEN 1 THEN 'männlich' WHEN 2 THEN 'weiblich' ELSE 'unbekannt' END AS Geschlecht
FROM j
