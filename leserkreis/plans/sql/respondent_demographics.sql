-- Regional keys, age class and gender label per study respondent.
WITH k AS (
    SELECT *, CASE WHEN length(CAST(S_GKZ_5 AS VARCHAR)) = 4 THEN '0' || CAST(S_GKZ_5 AS VARCHAR) ELSE CAST(S_GKZ_5 AS VARCHAR) END AS k5
    FROM study_basis
)
SELECT X_lfd_ID, k5 AS KGS_5, substr(k5, 1, 3) AS KGS_3, substr(k5, 1, 2) AS KGS_2,
       CASE WHEN S_Alter < 0 THEN NULL WHEN S_Alter < 30 THEN 'Unter 30' WHEN S_Alter < 40 THEN '30-40'
            WHEN S_Alter < 50 THEN '40-50' WHEN S_Alter < 60 THEN '50-60' WHEN S_Alter < 70 THEN '60-70'
            WHEN S_Alter < 80 THEN '70-80' WHEN S_Alter >= 80 THEN 'Über 80' END AS Altersklasse,
       CASE S_Geschlecht WHEN 1 THEN 'männlich' WHEN 2 THEN 'weiblich' ELSE 'unbekannt' END AS Geschlecht
FROM k
