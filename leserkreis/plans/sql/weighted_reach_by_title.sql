-- Readers at level 83, their weight and weighted share per title column.
WITH long AS (
    SELECT * FROM (SELECT X_lfd_ID, X_PGEW100, COLUMNS('^pWTK_') FROM print_reach) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^pWTK_')))
), total AS (SELECT sum(X_PGEW100) AS t FROM print_reach)
SELECT replace(col, 'pWTK_', '') AS Tageszeitung, count(*) FILTER (WHERE v >= 83) AS readers,
       coalesce(sum(X_PGEW100) FILTER (WHERE v >= 83), 0.0) AS weighted_readers,
       coalesce(sum(X_PGEW100) FILTER (WHERE v >= 83), 0.0) / (SELECT t FROM total) AS reach_share
FROM long GROUP BY col
