-- Mean answers before and since 1 April 2026 per organisation and question, with bounds of 1.96 standard errors.
WITH responses AS (
    SELECT DISTINCT * FROM survey_responses
), organisations AS (
    SELECT DISTINCT response_id, org_name FROM ({{survey_customer_match}})
    WHERE org_name IS NOT NULL AND trim(Kundennr) <> ''
), answers AS (
    UNPIVOT (
        SELECT response_id, received_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AS current, NPS, COLUMNS('BEW_GES|BEW_ASP_.*') FROM responses
    ) ON NPS, COLUMNS('BEW_GES|BEW_ASP_.*') INTO NAME question VALUE answer
), stats AS (
    SELECT org_name, question,
           count(*) FILTER (WHERE NOT current) AS n1, avg(answer) FILTER (WHERE NOT current) AS m1, var_samp(answer) FILTER (WHERE NOT current) AS v1,
           count(*) FILTER (WHERE current) AS n2, avg(answer) FILTER (WHERE current) AS m2, var_samp(answer) FILTER (WHERE current) AS v2
    FROM answers LEFT JOIN organisations USING (response_id)
    WHERE CASE WHEN question = 'NPS' THEN answer BETWEEN 0 AND 10 ELSE answer BETWEEN 1 AND 6 END
    GROUP BY org_name, question
)
SELECT org_name, question, n1 AS benchmark_answers, m1 AS benchmark_mean, n2 AS current_answers, m2 AS current_mean,
       m2 - m1 AS change, m2 - m1 - 1.96 * sqrt(v1 / n1 + v2 / n2) AS low, m2 - m1 + 1.96 * sqrt(v1 / n1 + v2 / n2) AS high
FROM stats WHERE n1 >= 2 AND n2 >= 2
