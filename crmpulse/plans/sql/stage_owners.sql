-- Every landed active-owner version typed.
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS owner_id,
       (j ->> 'email') AS email,
       (j ->> 'firstName') AS first_name,
       (j ->> 'lastName') AS last_name,
       CAST(NULLIF((j ->> 'archived'), '') AS BOOLEAN) AS archived_flag,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
       CAST(NULLIF((j ->> 'userId'), '') AS BIGINT) AS user_id,
       CAST(NULLIF((j ->> 'userIdIncludingInactive'), '') AS BIGINT) AS user_id_incl_inactive,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_owners) AS r
WHERE stream = 'owners'
