-- New customers per year and their running total.
WITH owner_parsed AS (
    SELECT stream, extracted_at AT TIME ZONE 'UTC' AS extracted_at, CAST(payload AS JSON) AS j FROM raw_owners
),
owner_candidates AS (
    SELECT CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS owner_id, j ->> 'email' AS email, j ->> 'firstName' AS first_name,
           j ->> 'lastName' AS last_name, stream = 'owners_archived' AS archived_flag,
           CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
           CASE WHEN stream = 'owners' THEN CAST(NULLIF(j ->> 'userId', '') AS BIGINT) END AS user_id, extracted_at
    FROM owner_parsed WHERE stream IN ('owners', 'owners_archived')
    UNION ALL
    SELECT CAST(NULLIF(j ->> 'id', '') AS BIGINT), j ->> 'email', j ->> 'firstName', j ->> 'lastName',
           CAST(NULLIF(j ->> 'archived', '') AS BOOLEAN), CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', NULL, extracted_at
    FROM owner_parsed WHERE stream = 'owners_archived'
),
current_owners AS (
    SELECT owner_id, email, first_name, last_name, coalesce(archived_flag, false) AS is_archived FROM (
        SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY updated_at DESC NULLS FIRST, extracted_at DESC,
                                     archived_flag DESC NULLS LAST) AS rn
        FROM owner_candidates) WHERE rn = 1
),
contact_versions AS (
    SELECT CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS contact_id,
           NULLIF((j -> 'properties' ->> 'email'), '') AS email,
           NULLIF((j -> 'properties' ->> 'firstname'), '') AS first_name, NULLIF((j -> 'properties' ->> 'lastname'), '') AS last_name,
           NULLIF((j -> 'properties' ->> 'lifecyclestage'), '') AS lifecycle_stage,
           CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
           coalesce(CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF(j ->> 'createdAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS created_at,
           coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_lastmodifieddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS updated_at,
           CAST(NULLIF((j -> 'properties' ->> 'hs_lifecyclestage_lead_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS became_lead_at,
           CAST(NULLIF((j -> 'properties' ->> 'hs_lifecyclestage_customer_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS became_customer_at,
           extracted_at
    FROM (SELECT CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS extracted_at FROM raw_contacts)
),
current_contacts AS (
    SELECT c.contact_id AS contact_pk, c.contact_id, c.email,
           trim(coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '')) AS full_name,
           c.lifecycle_stage, c.owner_id, o.email AS owner_email, c.created_at, c.became_lead_at,
           c.became_customer_at
    FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC NULLS FIRST,
                                       extracted_at DESC) AS rn FROM contact_versions) c
    LEFT JOIN current_owners o ON c.owner_id = o.owner_id
    WHERE c.rn = 1
),
yearly AS (
    SELECT date_trunc('year', became_customer_at) AS year_start, count(DISTINCT contact_pk) AS n
    FROM current_contacts WHERE became_customer_at IS NOT NULL GROUP BY 1
)
SELECT year_start, n AS new_customers_count,
       CAST(sum(n) OVER (ORDER BY year_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS total_customers_cumulative
FROM yearly
