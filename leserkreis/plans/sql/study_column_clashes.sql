-- Names that clash when the columns of both study tables are merged and cleaned.
WITH cols AS (
    SELECT column_name AS name, bool_or(p) AS in_print, bool_or(NOT p) AS in_basis
    FROM (SELECT column_name, true AS p FROM (DESCRIBE print_reach) UNION ALL SELECT column_name, false FROM (DESCRIBE study_basis))
    GROUP BY column_name
)
SELECT name, in_print, in_basis, 'both' AS issue FROM cols WHERE in_print AND in_basis
UNION ALL SELECT name, in_print, in_basis, 'case' FROM cols c
    WHERE EXISTS (SELECT 1 FROM cols o WHERE lower(o.name) = lower(c.name) AND o.name <> c.name)
UNION ALL SELECT name, in_print, in_basis, 'suffix' FROM cols WHERE contains(name, '_x') OR contains(name, '_y')
