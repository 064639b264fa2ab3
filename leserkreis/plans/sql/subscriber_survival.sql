-- Kaplan-Meier curve of the spells of each medium, with bounds of 1.96 standard errors.
WITH days AS (
    SELECT DISTINCT uid, org_name, medium, CAST(start_dtz AT TIME ZONE 'UTC' AS DATE) AS s, CAST(end_dtz AT TIME ZONE 'UTC' AS DATE) AS e
    FROM ({{person_contract_rows}})
    WHERE medium IN ('print', 'ep', 'pc') AND CAST(start_dtz AT TIME ZONE 'UTC' AS DATE) < CAST(end_dtz AT TIME ZONE 'UTC' AS DATE)
), marked AS (
    SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY uid, org_name, medium ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS begins
    FROM days
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY uid, org_name, medium ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS spell FROM marked
), lasted AS (
    SELECT medium, least(max(e), DATE '2026-06-30') - min(s) AS days, max(e) <= DATE '2026-06-30' AS over
    FROM numbered GROUP BY uid, org_name, medium, spell HAVING min(s) <= DATE '2026-06-30'
), steps AS (
    SELECT a.medium, a.days, (SELECT count(*) FROM lasted b WHERE b.medium = a.medium AND b.days >= a.days) AS at_risk, a.ended
    FROM (SELECT medium, days, count(*) AS ended FROM lasted WHERE over GROUP BY medium, days) a
), curve AS (
    SELECT medium, days, at_risk, ended, product(1 - ended / at_risk) OVER w AS survival,
           sum(CASE WHEN at_risk > ended THEN ended / (at_risk * (at_risk - ended)) END) OVER w AS v
    FROM steps WINDOW w AS (PARTITION BY medium ORDER BY days)
)
SELECT medium, CAST(days AS INTEGER) AS days, at_risk, ended, survival,
       CASE WHEN survival > 0 THEN greatest(0, survival * (1 - 1.96 * sqrt(v))) ELSE 0 END AS low,
       CASE WHEN survival > 0 THEN least(1, survival * (1 + 1.96 * sqrt(v))) ELSE 0 END AS high
FROM curve
