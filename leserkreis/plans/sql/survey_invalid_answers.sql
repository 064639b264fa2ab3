-- One row per response and problem: out-of-range recommendation, age, rating or flag answers, late receipt.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM survey_responses)
SELECT response_id, problem FROM (
    SELECT response_id, 'nps' AS problem FROM r WHERE NPS < 0 OR NPS > 10
    UNION ALL SELECT response_id, 'age' FROM r WHERE "ALTER" < 14 OR "ALTER" > 99
    UNION ALL SELECT response_id, 'rating' FROM r WHERE list_bool_or([c < 1 OR c > 6 FOR c IN [BEW_GES, BEW_ASP_01, BEW_ASP_06, BEW_ASP_08, BEW_ASP_09, BEW_ASP_10, BEW_ASP_11, BEW_ASP_12, BEW_ASP_04, BEW_ASP_14] IF c IS NOT NULL])
    UNION ALL SELECT response_id, 'flag' FROM r WHERE list_bool_or([c < 0 OR c > 1 FOR c IN [KINDER_HH_01, KINDER_HH_02, KINDER_HH_03, KINDER_HH_04, KINDER_HH_99, KANAL_WUNSCH_01, KANAL_WUNSCH_02, KANAL_WUNSCH_03, KANAL_WUNSCH_04, KANAL_WUNSCH_05, KANAL_WUNSCH_06, KANAL_WUNSCH_07, KANAL_WUNSCH_08, KANAL_WUNSCH_99] IF c IS NOT NULL])
    UNION ALL SELECT response_id, 'late' FROM r WHERE received_at > submitted_at + INTERVAL 7 DAY
)
