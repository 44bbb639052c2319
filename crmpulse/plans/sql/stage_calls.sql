-- Every landed call version typed.
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS call_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       CAST(NULLIF((j -> 'properties' ->> 'hs_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS call_timestamp,
       CAST(NULLIF((j -> 'properties' ->> 'hs_call_duration'), '') AS INTEGER) AS duration_seconds,
       (j -> 'properties' ->> 'hs_call_direction') AS direction,
       (j -> 'properties' ->> 'hs_call_status') AS status,
       (j -> 'properties' ->> 'hs_call_outcome') AS outcome,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       from_json(j -> 'deals', '["VARCHAR"]') AS deals_json,
       from_json(j -> 'tickets', '["VARCHAR"]') AS tickets_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_engagements) AS r
WHERE stream = 'engagements_calls'
