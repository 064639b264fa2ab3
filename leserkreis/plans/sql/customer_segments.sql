-- Customers and active customers per title group, gender, age class and district of the final profile.
WITH cp AS (
{{customer_profile}}
)
SELECT NameTageszeitungStudie, Gender, Altersklasse_Studie, KGS3, count(DISTINCT (UID, Org_Name)) AS customers,
       count(DISTINCT (UID, Org_Name)) FILTER (WHERE Status = 'aktiv') AS active
FROM cp GROUP BY ALL
