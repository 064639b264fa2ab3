-- Every pWTK_ column of every respondent, long, NULL values kept.
SELECT * FROM (SELECT X_lfd_ID, X_PGEW100, U_GG_FastCoverage, COLUMNS('^pWTK_') FROM print_reach) UNPIVOT INCLUDE NULLS (value FOR title_column IN (COLUMNS('^pWTK_')))
