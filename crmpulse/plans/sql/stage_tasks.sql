-- Every landed task version typed.
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS task_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       (j -> 'properties' ->> 'hs_task_subject') AS subject,
       (j -> 'properties' ->> 'hs_task_type') AS task_type,
       (j -> 'properties' ->> 'hs_task_family') AS task_family,
       (j -> 'properties' ->> 'hs_task_status') AS status,
       (j -> 'properties' ->> 'hs_task_priority') AS priority,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_task_is_completed'), '') AS INTEGER), 0) AS is_completed,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_task_is_overdue'), '') AS BOOLEAN), false) AS is_overdue,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_task_missed_due_date'), '') AS BOOLEAN), false) AS is_missed_due_date,
       CAST(NULLIF((j -> 'properties' ->> 'hs_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS task_timestamp,
       CAST(NULLIF((j -> 'properties' ->> 'hs_task_last_sales_activity_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_sales_activity_ts,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       from_json(j -> 'deals', '["VARCHAR"]') AS deals_json,
       from_json(j -> 'tickets', '["VARCHAR"]') AS tickets_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_engagements) AS r
WHERE stream = 'engagements_tasks'
