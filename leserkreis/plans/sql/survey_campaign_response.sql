-- Invitations, the responses that belong to them and their recommendation score, per campaign and channel.
WITH invitations AS (
    SELECT DISTINCT invitation_id, response_id, sent_at, KAMPAGNE, KANAL FROM survey_invitations
), responses AS (
    SELECT DISTINCT response_id, submitted_at, NPS FROM survey_responses
), belongs AS (
    SELECT i.invitation_id, CASE WHEN r.NPS BETWEEN 0 AND 10 THEN r.NPS END AS NPS
    FROM responses r JOIN invitations i ON i.response_id = r.response_id AND i.sent_at <= r.submitted_at
    QUALIFY row_number() OVER (PARTITION BY r.response_id ORDER BY i.sent_at DESC, i.invitation_id DESC) = 1
)
SELECT KAMPAGNE, KANAL, count(*) AS invitations, count(b.invitation_id) AS responses,
       count(b.invitation_id) / count(*) AS response_rate,
       100.0 * (count(*) FILTER (WHERE NPS >= 9) - count(*) FILTER (WHERE NPS <= 6)) / nullif(count(NPS), 0) AS nps
FROM invitations LEFT JOIN belongs b USING (invitation_id)
GROUP BY KAMPAGNE, KANAL
