-- Sanity figures of a study run, one row per metric.
WITH reach AS (
{{title_reach}}
), weighted AS (
{{title_reach_weighted}}
), modes AS (
{{title_modes_kgs5}}
), sample AS (
{{title_sample_83}}
)
SELECT 'respondents_83' AS metric, count(DISTINCT X_lfd_ID) AS value FROM sample
UNION ALL SELECT 'title_columns', count(*) FROM (DESCRIBE print_reach)
    WHERE regexp_matches(column_name, '^pWTK_.*(NORDSTERN_Medien|Hafen_Abendpost|Hauptstadt_Morgenblatt)')
UNION ALL SELECT 'reach_rows', count(*) FROM reach
UNION ALL SELECT 'reach_titles', count(DISTINCT Tageszeitung) FROM reach
UNION ALL SELECT 'weighted_rows', count(*) FROM weighted
UNION ALL SELECT 'final_titles', count(DISTINCT Tageszeitung) FROM modes
