-- Most frequent value (smallest on ties, NULLs ignored) of every final variable per title, gender, age class and KGS_5.
WITH fin AS (
{{title_reach_final}}
), f AS (
    SELECT * REPLACE (replace(replace(Tageszeitung, '_11TA0850_inkl_IKZ', ''), '_01TA2000', '') AS Tageszeitung)
    FROM fin WHERE Altersklasse IS NOT NULL
), g AS (SELECT DISTINCT Tageszeitung, Geschlecht, Altersklasse, KGS_5 FROM f),
m_X_lfd_ID AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(X_lfd_ID ORDER BY n DESC, X_lfd_ID ASC) AS X_lfd_ID
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, X_lfd_ID, count(*) AS n FROM f WHERE X_lfd_ID IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_X_PGEW100 AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(X_PGEW100 ORDER BY n DESC, X_PGEW100 ASC) AS X_PGEW100
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, X_PGEW100, count(*) AS n FROM f WHERE X_PGEW100 IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_U_GG_FastCoverage AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(U_GG_FastCoverage ORDER BY n DESC, U_GG_FastCoverage ASC) AS U_GG_FastCoverage
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, U_GG_FastCoverage, count(*) AS n FROM f WHERE U_GG_FastCoverage IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_Wert AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(Wert ORDER BY n DESC, Wert ASC) AS Wert
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, Wert, count(*) AS n FROM f WHERE Wert IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_X_HHGEW100 AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(X_HHGEW100 ORDER BY n DESC, X_HHGEW100 ASC) AS X_HHGEW100
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, X_HHGEW100, count(*) AS n FROM f WHERE X_HHGEW100 IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_S_GKZ_5 AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(S_GKZ_5 ORDER BY n DESC, S_GKZ_5 ASC) AS S_GKZ_5
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, S_GKZ_5, count(*) AS n FROM f WHERE S_GKZ_5 IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_S_Geschlecht AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(S_Geschlecht ORDER BY n DESC, S_Geschlecht ASC) AS S_Geschlecht
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, S_Geschlecht, count(*) AS n FROM f WHERE S_Geschlecht IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_S_Alter AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(S_Alter ORDER BY n DESC, S_Alter ASC) AS S_Alter
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, S_Alter, count(*) AS n FROM f WHERE S_Alter IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_C_Ortsgr_BIK AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(C_Ortsgr_BIK ORDER BY n DESC, C_Ortsgr_BIK ASC) AS C_Ortsgr_BIK
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, C_Ortsgr_BIK, count(*) AS n FROM f WHERE C_Ortsgr_BIK IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_KGS_3 AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(KGS_3 ORDER BY n DESC, KGS_3 ASC) AS KGS_3
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, KGS_3, count(*) AS n FROM f WHERE KGS_3 IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_U_GG_Panel AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(U_GG_Panel ORDER BY n DESC, U_GG_Panel ASC) AS U_GG_Panel
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, U_GG_Panel, count(*) AS n FROM f WHERE U_GG_Panel IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_S_Bundesland AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(S_Bundesland ORDER BY n DESC, S_Bundesland ASC) AS S_Bundesland
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, S_Bundesland, count(*) AS n FROM f WHERE S_Bundesland IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_M_Mediatyp AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(M_Mediatyp ORDER BY n DESC, M_Mediatyp ASC) AS M_Mediatyp
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, M_Mediatyp, count(*) AS n FROM f WHERE M_Mediatyp IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_C_v001 AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(C_v001 ORDER BY n DESC, C_v001 ASC) AS C_v001
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, C_v001, count(*) AS n FROM f WHERE C_v001 IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_C_v002 AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(C_v002 ORDER BY n DESC, C_v002 ASC) AS C_v002
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, C_v002, count(*) AS n FROM f WHERE C_v002 IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
)
SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, X_lfd_ID, X_PGEW100, U_GG_FastCoverage, Wert, X_HHGEW100, S_GKZ_5, S_Geschlecht, S_Alter, C_Ortsgr_BIK, KGS_3, U_GG_Panel, S_Bundesland, M_Mediatyp, C_v001, C_v002
FROM g
LEFT JOIN m_X_lfd_ID USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_X_PGEW100 USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_U_GG_FastCoverage USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_Wert USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_X_HHGEW100 USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_S_GKZ_5 USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_S_Geschlecht USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_S_Alter USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_C_Ortsgr_BIK USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_KGS_3 USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_U_GG_Panel USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_S_Bundesland USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_M_Mediatyp USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_C_v001 USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
LEFT JOIN m_C_v002 USING (Tageszeitung, Geschlecht, Altersklasse, KGS_5)
