-- Answers per response with master data and without personal data; rows that differ only in what is left out become one.
WITH invited AS (
    SELECT i.*, row_number() OVER (PARTITION BY i.response_id ORDER BY i.sent_at DESC, i.invitation_id DESC) AS place
    FROM survey_invitations i
    WHERE EXISTS (SELECT 1 FROM survey_responses r WHERE r.response_id = i.response_id AND i.sent_at <= r.submitted_at)
), delta AS (
    {{survey_delta_with_ids}}
)
SELECT DISTINCT d.response_id,
       Org_Name, Titel, Medium, Role, Status, NPS, SEX, "ALTER", KINDER_HH_01, KINDER_HH_02, KINDER_HH_03,
       KINDER_HH_04, KINDER_HH_99, BEW_GES, BEW_ASP_01, BEW_ASP_06, BEW_ASP_08, BEW_ASP_09, BEW_ASP_10, BEW_ASP_11,
       BEW_ASP_12, BEW_ASP_04, BEW_ASP_14, ABO_VERL, KANAL_WUNSCH_01, KANAL_WUNSCH_02, KANAL_WUNSCH_03,
       KANAL_WUNSCH_04, KANAL_WUNSCH_05, KANAL_WUNSCH_06, KANAL_WUNSCH_07, KANAL_WUNSCH_08, KANAL_WUNSCH_99,
       ALTERSKLASSE,
       t.STANDORT_KURZ AS STANDORT, t.STANDORT_ORDER, t.TITEL_ORDER, m.MEDIUM_ORDER, i.KAMPAGNE, i.KANAL, i.ORT_FAV,
       p.Punkt AS GEO_KOORDINATE
FROM delta d
LEFT JOIN survey_titles t ON t.TITEL_SURVEY = d.Titel
LEFT JOIN survey_media m ON m.MEDIUM_ID = d.Medium
LEFT JOIN invited i ON i.response_id = d.response_id AND i.place = 1
LEFT JOIN place_points p ON p.ORT_FAV = i.ORT_FAV
