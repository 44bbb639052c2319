-- Every landed ticket version typed.
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS ticket_id,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS created_at,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_lastmodifieddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS updated_at,
       (j -> 'properties' ->> 'subject') AS subject,
       (j -> 'properties' ->> 'content') AS content,
       (j -> 'properties' ->> 'source_type') AS source_type,
       CAST(NULLIF((j -> 'properties' ->> 'closed_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closed_date,
       (j -> 'properties' ->> 'hs_pipeline') AS pipeline_id,
       (j -> 'properties' ->> 'hs_pipeline_stage') AS pipeline_stage_id,
       CAST(NULLIF((j -> 'properties' ->> 'time_to_close'), '') AS BIGINT) AS time_to_close_ms,
       CAST(NULLIF((j -> 'properties' ->> 'created_by'), '') AS BIGINT) AS created_by_contact_id,
       CAST(NULLIF((j -> 'properties' ->> 'hs_primary_company_id'), '') AS BIGINT) AS primary_company_id,
       (j -> 'properties' ->> 'hs_primary_company_name') AS primary_company_name,
       CAST(NULLIF((j -> 'properties' ->> 'hs_last_closed_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_closed_date,
       CAST(NULLIF((j -> 'properties' ->> 'closed_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' IS NOT NULL AS is_closed,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_tickets) AS r
