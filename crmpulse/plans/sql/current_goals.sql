-- Current state of every goal with period parts and owner attributes.
WITH stage_goals AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS goal_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       (j -> 'properties' ->> 'hs_goal_name') AS goal_name,
       (j -> 'properties' ->> 'hs_goal_type') AS goal_type,
       (j -> 'properties' ->> 'hs_status') AS status,
       (j -> 'properties' ->> 'hs_outcome') AS outcome,
       CAST(NULLIF((j -> 'properties' ->> 'hs_start_datetime'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS start_datetime,
       CAST(NULLIF((j -> 'properties' ->> 'hs_end_datetime'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS end_datetime,
       CAST(NULLIF((j -> 'properties' ->> 'hs_assignee_user_id'), '') AS BIGINT) AS assignee_user_id,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       CAST(NULLIF((j -> 'properties' ->> 'hs_target_amount'), '') AS DECIMAL(20, 6)) AS target_amount,
       CAST(NULLIF((j -> 'properties' ->> 'hs_target_amount_in_home_currency'), '') AS DECIMAL(20, 6)) AS target_amount_home_currency,
       CAST(NULLIF((j -> 'properties' ->> 'hs_kpi_value'), '') AS DECIMAL(20, 6)) AS kpi_value,
       CAST(NULLIF((j -> 'properties' ->> 'hs_kpi_progress_percent'), '') AS DOUBLE) AS kpi_progress_percent,
       (j -> 'properties' ->> 'hs_goal_target_currency_code') AS currency_code,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_goals) AS r
),
current_owners AS (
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
),
goal_latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY goal_id ORDER BY updated_at_raw DESC NULLS FIRST, extracted_at DESC) AS rn FROM stage_goals) WHERE rn = 1),
current_goals AS (
    SELECT g.goal_id, g.goal_name, g.goal_type, g.status, g.outcome, g.start_datetime AS start_at,
           g.end_datetime AS end_at, CAST(year(g.start_datetime) AS INTEGER) AS start_year,
           CAST(month(g.start_datetime) AS INTEGER) AS start_month, CAST(year(g.end_datetime) AS INTEGER) AS end_year,
           CAST(month(g.end_datetime) AS INTEGER) AS end_month, g.assignee_user_id, g.owner_id, o.email AS owner_email, o.first_name AS owner_first_name, o.last_name AS owner_last_name, o.is_archived AS owner_is_archived,
           g.target_amount, g.target_amount_home_currency, g.kpi_value, g.kpi_progress_percent, g.currency_code,
           g.created_at_raw, g.updated_at_raw, g.extracted_at
    FROM goal_latest g LEFT JOIN current_owners o ON g.owner_id = o.owner_id
)
SELECT * FROM current_goals
