-- Keys in more than one person row and the number of exact copies among them.
WITH whole AS (
    SELECT uid, org_name, count(*) AS copies FROM person
    GROUP BY uid, master_uid, org_name, sub, reference, product_usage, postal_address
)
SELECT uid, org_name, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS identical_copies
FROM whole GROUP BY uid, org_name HAVING sum(copies) > 1
