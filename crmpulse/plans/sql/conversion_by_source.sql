-- Per first-touch analytics source: contacts, leads, customers and customers per lead.
WITH owner_parsed AS (
    SELECT stream, extracted_at AT TIME ZONE 'UTC' AS extracted_at, CAST(payload AS JSON) AS j
    FROM raw_owners
),
owner_typed AS (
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
    FROM owner_parsed
    WHERE stream IN ('owners', 'owners_archived')
),
owner_candidates AS (
    SELECT owner_id, email, first_name, last_name, stream = 'owners_archived' AS archived_flag,
           created_at, updated_at, user_id, user_id_incl_inactive, extracted_at
    FROM owner_typed
    UNION ALL
    SELECT owner_id, email, first_name, last_name, payload_archived, created_at, updated_at,
           NULL, user_id_incl_inactive, extracted_at
    FROM owner_typed WHERE stream = 'owners_archived'
),
owner_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY owner_id
        ORDER BY updated_at DESC NULLS FIRST, extracted_at DESC, archived_flag DESC NULLS LAST) AS rn
    FROM owner_candidates
),
current_owners AS (
    SELECT owner_id, email, coalesce(archived_flag, false) AS is_archived FROM owner_ranked WHERE rn = 1
),
contact_rows AS (
    SELECT
        CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS contact_id,
        CAST(NULLIF(j -> 'properties' ->> 'hubspot_owner_id', '') AS BIGINT) AS owner_id,
        coalesce(CAST(NULLIF(j -> 'properties' ->> 'hs_lastmodifieddate', '') AS TIMESTAMPTZ),
                 CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS updated_at,
        CAST(NULLIF(j -> 'properties' ->> 'hs_lifecyclestage_lead_date', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS lead_at,
        CAST(NULLIF(j -> 'properties' ->> 'hs_lifecyclestage_customer_date', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS customer_at,
        NULLIF(j -> 'properties' ->> 'hs_analytics_source', '') AS analytics_source,
        extracted_at
    FROM (SELECT CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS extracted_at FROM raw_contacts)
),
current_contacts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY contact_id
                                     ORDER BY updated_at DESC NULLS FIRST, extracted_at DESC) AS rn
        FROM contact_rows)
    WHERE rn = 1
),
leads AS (
    SELECT c.contact_id, c.owner_id, o.email AS owner_email, c.analytics_source,
           c.lead_at IS NOT NULL AS is_lead, c.customer_at IS NOT NULL AS is_customer
    FROM current_contacts c LEFT JOIN current_owners o ON c.owner_id = o.owner_id
)
SELECT analytics_source AS source, count(*) AS contacts_count,
       count(*) FILTER (WHERE is_lead) AS leads_count,
       count(*) FILTER (WHERE is_customer) AS customers_count,
       CASE WHEN count(*) FILTER (WHERE is_lead) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE is_customer) AS DOUBLE) / count(*) FILTER (WHERE is_lead) END
           AS conversion_rate
FROM leads WHERE analytics_source IS NOT NULL
GROUP BY analytics_source
