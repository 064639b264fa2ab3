-- Days from submission to receipt per organisation of the matched customers, with the share received by then.
WITH responses AS (
    SELECT response_id, any_value(Kundennr) AS Kundennr,
           greatest(0, CAST(ceil(any_value(epoch_us(received_at) - epoch_us(submitted_at)) / 86400000000.0) AS INTEGER)) AS days
    FROM survey_responses GROUP BY response_id
), numbers AS (
    SELECT DISTINCT org_name, right('00' || r.address, 10) AS number
    FROM (SELECT org_name, unnest(reference) AS r FROM person WHERE uid = master_uid)
    WHERE r.system = 'erp_msd' AND r.reference = 'gp_nummer' AND org_name IS NOT NULL
), organisations AS (
    SELECT DISTINCT response_id, org_name
    FROM responses JOIN numbers ON right('00' || replace(Kundennr, ' ', ''), 10) = number
    WHERE trim(Kundennr) <> ''
), counts AS (
    SELECT org_name, days, count(*) AS responses
    FROM responses LEFT JOIN organisations USING (response_id)
    GROUP BY org_name, days
)
SELECT org_name, days, responses,
       sum(responses) OVER (PARTITION BY org_name ORDER BY days) / sum(responses) OVER (PARTITION BY org_name) AS share_within
FROM counts
