-- Reach rows repeated by the person weight truncated toward zero; NULL or negative weights left out.
WITH reach AS (
{{title_reach}}
)
SELECT r.* EXCLUDE (copy) FROM (SELECT *, unnest(range(CAST(trunc(X_PGEW100) AS BIGINT))) AS copy FROM reach WHERE X_PGEW100 >= 0) r
