-- Current state of every contact with full name and owner attributes.
WITH stage_contacts AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS contact_id,
       NULLIF((j -> 'properties' ->> 'email'), '') AS email,
       NULLIF((j -> 'properties' ->> 'firstname'), '') AS first_name,
       NULLIF((j -> 'properties' ->> 'lastname'), '') AS last_name,
       NULLIF((j -> 'properties' ->> 'country'), '') AS country,
       NULLIF((j -> 'properties' ->> 'lifecyclestage'), '') AS lifecycle_stage,
       NULLIF((j -> 'properties' ->> 'hs_lead_status'), '') AS lead_status,
       NULLIF((j -> 'properties' ->> 'hs_marketable_status'), '') AS marketable_status,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS created_at,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_lastmodifieddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS updated_at,
       CAST(NULLIF((j -> 'properties' ->> 'hs_lifecyclestage_lead_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS lifecyclestage_lead_date,
       CAST(NULLIF((j -> 'properties' ->> 'hs_lifecyclestage_opportunity_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS lifecyclestage_opportunity_date,
       CAST(NULLIF((j -> 'properties' ->> 'hs_lifecyclestage_customer_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS lifecyclestage_customer_date,
       NULLIF((j -> 'properties' ->> 'hs_analytics_source'), '') AS analytics_source,
       NULLIF((j -> 'properties' ->> 'hs_analytics_first_url'), '') AS analytics_first_url,
       NULLIF((j -> 'properties' ->> 'hs_analytics_first_referrer'), '') AS analytics_first_referrer,
       CAST(NULLIF((j -> 'properties' ->> 'hs_analytics_num_page_views'), '') AS INTEGER) AS num_page_views,
       CAST(NULLIF((j -> 'properties' ->> 'hs_analytics_num_visits'), '') AS INTEGER) AS num_visits,
       CAST(NULLIF((j -> 'properties' ->> 'hs_analytics_first_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS first_analytics_ts,
       CAST(NULLIF((j -> 'properties' ->> 'hs_analytics_last_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_analytics_ts,
       NULLIF((j -> 'properties' ->> 'hs_analytics_first_touch_converting_campaign'), '') AS first_touch_campaign,
       NULLIF((j -> 'properties' ->> 'hs_analytics_last_touch_converting_campaign'), '') AS last_touch_campaign,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_contacts) AS r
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
contact_latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC NULLS FIRST, extracted_at DESC) AS rn FROM stage_contacts) WHERE rn = 1),
current_contacts AS (
    SELECT c.contact_id AS contact_pk, c.contact_id, c.email, c.first_name, c.last_name,
           trim(coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '')) AS full_name, c.country,
           c.owner_id, o.email AS owner_email, o.first_name AS owner_first_name, o.last_name AS owner_last_name, o.is_archived AS owner_is_archived, c.lifecycle_stage, c.lead_status,
           c.marketable_status AS is_marketable, c.created_at, c.updated_at,
           c.lifecyclestage_lead_date AS became_lead_at, c.lifecyclestage_opportunity_date AS became_opportunity_at,
           c.lifecyclestage_customer_date AS became_customer_at, c.analytics_source, c.analytics_first_url,
           c.analytics_first_referrer, c.num_page_views, c.num_visits, c.first_analytics_ts AS first_analytics_at,
           c.last_analytics_ts AS last_analytics_at, c.first_touch_campaign, c.last_touch_campaign,
           c.companies_json, c.extracted_at
    FROM contact_latest c LEFT JOIN current_owners o ON c.owner_id = o.owner_id
)
SELECT * FROM current_contacts
