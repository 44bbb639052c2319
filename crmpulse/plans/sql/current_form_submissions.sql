-- Current state of every form submission.
WITH stage_form_submissions AS (
SELECT (j ->> 'formId') AS form_id,
       (j ->> 'pageUrl') AS page_url,
       (j ->> 'conversionId') AS conversion_id,
       epoch_ms(CAST(NULLIF((j ->> 'submittedAt'), '') AS BIGINT)) AS submitted_at,
       epoch_ms(CAST(NULLIF((j ->> 'updatedAt'), '') AS BIGINT)) AS updated_at,
       from_json(j -> 'values', '[{"name": "VARCHAR", "value": "VARCHAR"}]') AS values_json,
       list_filter(from_json(j -> 'values', '[{"name": "VARCHAR", "value": "VARCHAR"}]'), lambda a: a.name = 'email')[1].value AS email,
       list_filter(from_json(j -> 'values', '[{"name": "VARCHAR", "value": "VARCHAR"}]'), lambda a: a.name = 'firstname')[1].value AS first_name,
       list_filter(from_json(j -> 'values', '[{"name": "VARCHAR", "value": "VARCHAR"}]'), lambda a: a.name = 'lastname')[1].value AS last_name,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_form_submissions) AS r
)
SELECT conversion_id AS submission_id, form_id, page_url, submitted_at, updated_at, extracted_at, email,
       first_name, last_name, values_json
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY updated_at DESC NULLS FIRST, extracted_at DESC) AS rn FROM stage_form_submissions) WHERE rn = 1)
