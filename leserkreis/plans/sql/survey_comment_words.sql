-- Words of the survey remarks: responses that use them and their mean recommendation score.
WITH responses AS (
    SELECT response_id, any_value(NPS) AS NPS, any_value(NPS_POS_ZUS) AS pos, any_value(NPS_NEG_ZUS) AS neg
    FROM survey_responses GROUP BY response_id
), texts AS (
    SELECT response_id, NPS, 'NPS_POS_ZUS' AS remark, pos AS text FROM responses
    UNION ALL SELECT response_id, NPS, 'NPS_NEG_ZUS', neg FROM responses
), words AS (
    SELECT DISTINCT response_id, NPS, remark, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM texts
)
SELECT remark, word, count(*) AS responses, avg(NPS) AS mean_nps FROM words GROUP BY remark, word
