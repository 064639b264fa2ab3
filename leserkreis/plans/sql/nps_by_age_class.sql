-- Net promoter score per survey age class, each response once.
WITH r AS (SELECT DISTINCT response_id, NPS, "ALTER" FROM survey_responses WHERE NPS IS NOT NULL)
SELECT a.AK_SURVEYS AS age_class, count(*) AS responses,
       count(*) FILTER (WHERE NPS >= 9) AS promoters, count(*) FILTER (WHERE NPS <= 6) AS detractors,
       100.0 * (count(*) FILTER (WHERE NPS >= 9) - count(*) FILTER (WHERE NPS <= 6)) / count(*) AS nps
FROM r LEFT JOIN age_classes a ON a."ALTER" = CAST(r."ALTER" AS VARCHAR)
GROUP BY a.AK_SURVEYS
