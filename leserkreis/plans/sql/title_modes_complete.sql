-- Modes of weight, reading value, age and town size over every title x gender x age class x district.
WITH fin AS (
{{title_reach_final}}
), f AS (
    SELECT * REPLACE (replace(replace(Tageszeitung, '_11TA0850_inkl_IKZ', ''), '_01TA2000', '') AS Tageszeitung)
    FROM fin WHERE Altersklasse IS NOT NULL
), g AS (
    SELECT t.Tageszeitung, s.Geschlecht, a.Altersklasse, k.KGS_5
    FROM (SELECT DISTINCT Tageszeitung FROM f) t, (SELECT DISTINCT Geschlecht FROM f) s,
         (SELECT unnest(['Unter 30', '30-40', '40-50', '50-60', '60-70', '70-80', 'Über 80']) AS Altersklasse) a,
         (SELECT DISTINCT KGS_5 FROM f) k
),
m_X_PGEW100 AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(X_PGEW100 ORDER BY n DESC, X_PGEW100 ASC) AS X_PGEW100
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, X_PGEW100, count(*) AS n FROM f WHERE X_PGEW100 IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_Wert AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(Wert ORDER BY n DESC, Wert ASC) AS Wert
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, Wert, count(*) AS n FROM f WHERE Wert IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_S_Alter AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(S_Alter ORDER BY n DESC, S_Alter ASC) AS S_Alter
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, S_Alter, count(*) AS n FROM f WHERE S_Alter IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_C_Ortsgr_BIK AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(C_Ortsgr_BIK ORDER BY n DESC, C_Ortsgr_BIK ASC) AS C_Ortsgr_BIK
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, C_Ortsgr_BIK, count(*) AS n FROM f WHERE C_Ortsgr_BIK IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
)
SELECT g.Tageszeitung, g.Geschlecht, g.Altersklasse, g.KGS_5, m_X_PGEW100.X_PGEW100, m_Wert.Wert, m_S_Alter.S_Alter, m_C_Ortsgr_BIK.C_Ortsgr_BIK
FROM g
LEFT JOIN m_X_PGEW100 ON m_X_PGEW100.Tageszeitung = g.Tageszeitung AND m_X_PGEW100.Geschlecht = g.Geschlecht AND m_X_PGEW100.Altersklasse = g.Altersklasse AND m_X_PGEW100.KGS_5 = g.KGS_5
LEFT JOIN m_Wert ON m_Wert.Tageszeitung = g.Tageszeitung AND m_Wert.Geschlecht = g.Geschlecht AND m_Wert.Altersklasse = g.Altersklasse AND m_Wert.KGS_5 = g.KGS_5
LEFT JOIN m_S_Alter ON m_S_Alter.Tageszeitung = g.Tageszeitung AND m_S_Alter.Geschlecht = g.Geschlecht AND m_S_Alter.Altersklasse = g.Altersklasse AND m_S_Alter.KGS_5 = g.KGS_5
LEFT JOIN m_C_Ortsgr_BIK ON m_C_Ortsgr_BIK.Tageszeitung = g.Tageszeitung AND m_C_Ortsgr_BIK.Geschlecht = g.Geschlecht AND m_C_Ortsgr_BIK.Altersklasse = g.Altersklasse AND m_C_Ortsgr_BIK.KGS_5 = g.KGS_5
