-- Per title, gender, age class and 5-digit key: values with the largest sum of truncated weights, smallest on ties.
WITH reach AS (
{{title_reach}}
), r AS (
    SELECT replace(replace(Tageszeitung, '_11TA0850_inkl_IKZ', ''), '_01TA2000', '') AS Tageszeitung, Geschlecht, Altersklasse, KGS_5,
           Wert, S_Alter, C_Ortsgr_BIK, CAST(trunc(X_PGEW100) AS BIGINT) AS n
    FROM reach WHERE Altersklasse IS NOT NULL AND X_PGEW100 >= 1
), g AS (SELECT DISTINCT Tageszeitung, Geschlecht, Altersklasse, KGS_5 FROM r),
m_Wert AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(Wert ORDER BY s DESC, Wert ASC) AS Wert
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, Wert, sum(n) AS s FROM r WHERE Wert IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_S_Alter AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(S_Alter ORDER BY s DESC, S_Alter ASC) AS S_Alter
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, S_Alter, sum(n) AS s FROM r WHERE S_Alter IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
),
m_C_Ortsgr_BIK AS (
    SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, first(C_Ortsgr_BIK ORDER BY s DESC, C_Ortsgr_BIK ASC) AS C_Ortsgr_BIK
    FROM (SELECT Tageszeitung, Geschlecht, Altersklasse, KGS_5, C_Ortsgr_BIK, sum(n) AS s FROM r WHERE C_Ortsgr_BIK IS NOT NULL GROUP BY ALL) GROUP BY Tageszeitung, Geschlecht, Altersklasse, KGS_5
)
SELECT g.Tageszeitung, g.Geschlecht, g.Altersklasse, g.KGS_5, m_Wert.Wert, m_S_Alter.S_Alter, m_C_Ortsgr_BIK.C_Ortsgr_BIK
FROM g
LEFT JOIN m_Wert ON m_Wert.Tageszeitung IS NOT DISTINCT FROM g.Tageszeitung AND m_Wert.Geschlecht IS NOT DISTINCT FROM g.Geschlecht AND m_Wert.Altersklasse IS NOT DISTINCT FROM g.Altersklasse AND m_Wert.KGS_5 IS NOT DISTINCT FROM g.KGS_5
LEFT JOIN m_S_Alter ON m_S_Alter.Tageszeitung IS NOT DISTINCT FROM g.Tageszeitung AND m_S_Alter.Geschlecht IS NOT DISTINCT FROM g.Geschlecht AND m_S_Alter.Altersklasse IS NOT DISTINCT FROM g.Altersklasse AND m_S_Alter.KGS_5 IS NOT DISTINCT FROM g.KGS_5
LEFT JOIN m_C_Ortsgr_BIK ON m_C_Ortsgr_BIK.Tageszeitung IS NOT DISTINCT FROM g.Tageszeitung AND m_C_Ortsgr_BIK.Geschlecht IS NOT DISTINCT FROM g.Geschlecht AND m_C_Ortsgr_BIK.Altersklasse IS NOT DISTINCT FROM g.Altersklasse AND m_C_Ortsgr_BIK.KGS_5 IS NOT DISTINCT FROM g.KGS_5
