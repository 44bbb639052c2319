-- Current state of every owner from both owner streams.
WITH parsed AS (
    SELECT stream, extracted_at AT TIME ZONE 'UTC' AS extracted_at, CAST(payload AS JSON) AS j
    FROM raw_owners
),
typed AS (
    SELECT
        stream,
        CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS owner_id,
        j ->> 'email' AS email,
        j ->> 'firstName' AS first_name,
        j ->> 'lastName' AS last_name,
        CAST(NULLIF(j ->> 'archived', '') AS BOOLEAN) AS payload_archived,
        CAST(NULLIF(j ->> 'createdAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
        CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
        CASE WHEN stream = 'owners' THEN CAST(NULLIF(j ->> 'userId', '') AS BIGINT) END AS user_id,
        CAST(NULLIF(j ->> 'userIdIncludingInactive', '') AS BIGINT) AS user_id_incl_inactive,
        extracted_at
    FROM parsed
    WHERE stream IN ('owners', 'owners_archived')
),
candidates AS (
    SELECT owner_id, email, first_name, last_name, stream = 'owners_archived' AS archived_flag,
           created_at, updated_at, user_id, user_id_incl_inactive, extracted_at
    FROM typed
    UNION ALL
    SELECT owner_id, email, first_name, last_name, payload_archived, created_at, updated_at,
           NULL, user_id_incl_inactive, extracted_at
    FROM typed WHERE stream = 'owners_archived'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY owner_id
        ORDER BY updated_at DESC NULLS FIRST, extracted_at DESC, archived_flag DESC NULLS LAST) AS rn
    FROM candidates
)
SELECT owner_id, email, first_name, last_name, coalesce(archived_flag, false) AS is_archived,
       created_at, updated_at, coalesce(user_id, user_id_incl_inactive) AS user_id, extracted_at
FROM ranked WHERE rn = 1
