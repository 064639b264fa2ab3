-- Survey rows matched by customer number to the usage profile, answers as text, survey age class.
SELECT * EXCLUDE (response_id) FROM ({{survey_delta_with_ids}})
