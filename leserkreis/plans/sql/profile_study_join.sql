-- Each final profile row with the study modes of its title group, gender, age class and 3-digit district.
WITH cp AS (
{{customer_profile}}
), m AS (
{{title_modes_kgs3}}
)
SELECT cp.UID, cp.Org_Name, cp.Titel, cp.NameTageszeitungStudie, cp.Gender, cp.Altersklasse_Studie, cp.KGS3,
       m.Wert AS mode_Wert, m.C_Ortsgr_BIK AS mode_C_Ortsgr_BIK, m.S_Bundesland AS mode_S_Bundesland
FROM cp LEFT JOIN m ON m.Tageszeitung = cp.NameTageszeitungStudie AND m.Geschlecht = cp.Gender
    AND m.Altersklasse = cp.Altersklasse_Studie AND m.KGS_3 = cp.KGS3
