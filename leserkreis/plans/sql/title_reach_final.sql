-- Weighted reach rows with the final variables; missing text written as 'nan' except the age class.
WITH reach AS (
{{title_reach}}
), rep AS (
    SELECT * EXCLUDE (copy) FROM (SELECT *, unnest(range(CAST(trunc(X_PGEW100) AS BIGINT))) AS copy FROM reach WHERE X_PGEW100 >= 0)
)
SELECT r.X_lfd_ID AS X_lfd_ID,
       r.X_PGEW100 AS X_PGEW100,
       r.U_GG_FastCoverage AS U_GG_FastCoverage,
       coalesce(r.Tageszeitung, 'nan') AS Tageszeitung,
       r.Wert AS Wert,
       r.X_HHGEW100 AS X_HHGEW100,
       r.S_GKZ_5 AS S_GKZ_5,
       r.S_Geschlecht AS S_Geschlecht,
       r.S_Alter AS S_Alter,
       r.C_Ortsgr_BIK AS C_Ortsgr_BIK,
       coalesce(r.KGS_5, 'nan') AS KGS_5,
       coalesce(r.KGS_3, 'nan') AS KGS_3,
       r.Altersklasse AS Altersklasse,
       coalesce(r.Geschlecht, 'nan') AS Geschlecht,
       b.U_GG_Panel AS U_GG_Panel,
       coalesce(b.S_Bundesland, 'nan') AS S_Bundesland,
       coalesce(b.M_Mediatyp, 'nan') AS M_Mediatyp,
       b.C_v001 AS C_v001,
       b.C_v002 AS C_v002
FROM rep r LEFT JOIN study_basis b ON b.X_lfd_ID = r.X_lfd_ID
