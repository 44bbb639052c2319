-- Every landed form version typed.
SELECT (j ->> 'id') AS form_id,
       (j ->> 'name') AS form_name,
       (j ->> 'formType') AS form_type,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
       (j -> 'configuration' ->> 'language') AS language,
       CAST(NULLIF((j -> 'configuration' ->> 'notifyContactOwner'), '') AS BOOLEAN) AS notify_contact_owner,
       CAST(j -> 'configuration' -> 'postSubmitAction' AS VARCHAR) AS post_submit_action_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_forms) AS r
