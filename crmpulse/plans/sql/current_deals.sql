-- Current state of every deal with stage and owner attributes.
WITH stage_deals AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS deal_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       (j -> 'properties' ->> 'dealname') AS deal_name,
       (j -> 'properties' ->> 'pipeline') AS pipeline_id,
       (j -> 'properties' ->> 'dealstage') AS deal_stage_id,
       NULLIF((j -> 'properties' ->> 'dealtype'), '') AS deal_type,
       (j -> 'properties' ->> 'deal_currency_code') AS currency,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       CAST(NULLIF((j -> 'properties' ->> 'hs_primary_associated_company'), '') AS BIGINT) AS primary_company_id,
       CAST(NULLIF((j -> 'properties' ->> 'hs_acv'), '') AS DECIMAL(20, 6)) AS hs_acv,
       CAST(NULLIF((j -> 'properties' ->> 'hs_tcv'), '') AS DECIMAL(20, 6)) AS hs_tcv,
       CAST(NULLIF((j -> 'properties' ->> 'amount_in_home_currency'), '') AS DECIMAL(20, 6)) AS amount_in_home_currency,
       CAST(NULLIF((j -> 'properties' ->> 'hs_closed_amount'), '') AS DECIMAL(20, 6)) AS hs_closed_amount,
       CAST(NULLIF((j -> 'properties' ->> 'hs_closed_amount_in_home_currency'), '') AS DECIMAL(20, 6)) AS hs_closed_amount_in_home_currency,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_is_closed'), '') AS BOOLEAN), false) AS is_closed,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_is_closed_won'), '') AS BOOLEAN), false) AS is_won,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_is_closed_lost'), '') AS BOOLEAN), false) AS is_lost,
       CAST(NULLIF((j -> 'properties' ->> 'hs_deal_stage_probability'), '') AS DOUBLE) AS stage_probability,
       CAST(NULLIF((j -> 'properties' ->> 'hs_deal_stage_probability_shadow'), '') AS DOUBLE) AS stage_probability_shadow,
       (j -> 'properties' ->> 'hs_analytics_latest_source') AS analytics_latest_source,
       CAST(NULLIF((j -> 'properties' ->> 'hs_analytics_latest_source_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS analytics_latest_source_ts,
       NULLIF((j -> 'properties' ->> 'hs_analytics_source_data_1'), '') AS analytics_source_data_1,
       CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS createdate,
       CAST(NULLIF((j -> 'properties' ->> 'closedate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closedate,
       CAST(NULLIF((j -> 'properties' ->> 'hs_lastmodifieddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS lastmodifieddate,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_assigneddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS owner_assigned_at,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       from_json(j -> 'line_items', '["VARCHAR"]') AS line_items_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_deals) AS r
),
stage_deal_stages AS (
SELECT j ->> 'id' AS pipeline_id, j ->> 'label' AS pipeline_label, s.value ->> 'id' AS stage_id,
       s.value ->> 'label' AS stage_label,
       coalesce(CAST(NULLIF(s.value -> 'metadata' ->> 'isClosed', '') AS BOOLEAN), false) AS is_closed_stage,
       CAST(NULLIF(s.value -> 'metadata' ->> 'probability', '') AS DOUBLE) AS stage_probability,
       CAST(NULLIF(s.value ->> 'displayOrder', '') AS INTEGER) AS display_order, x_at AS extracted_at
FROM (SELECT CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_pipelines
      WHERE stream = 'deal_pipelines') AS p
LEFT JOIN LATERAL (SELECT * FROM json_each(p.j -> 'stages')) AS s ON true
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
deal_latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY updated_at_raw DESC NULLS FIRST, extracted_at DESC) AS rn FROM stage_deals) WHERE rn = 1),
current_deals AS (
    SELECT d.deal_id AS deal_pk, d.deal_id, d.deal_name, d.deal_type, d.currency, d.owner_id, o.email AS owner_email, o.first_name AS owner_first_name, o.last_name AS owner_last_name, o.is_archived AS owner_is_archived,
           d.pipeline_id, s.pipeline_label, d.deal_stage_id, s.stage_label, s.is_closed_stage,
           s.display_order AS stage_display_order, s.stage_probability AS pipeline_stage_probability,
           d.stage_probability, d.stage_probability_shadow, d.is_closed, d.is_won, d.is_lost,
           CASE WHEN d.is_won THEN 'WON' WHEN d.is_lost THEN 'LOST' WHEN d.is_closed THEN 'CLOSED_OTHER'
                ELSE 'OPEN' END AS deal_status,
           d.hs_acv, d.hs_tcv, d.amount_in_home_currency, d.hs_closed_amount, d.hs_closed_amount_in_home_currency,
           d.createdate AS created_at, CAST(d.createdate AS DATE) AS created_date,
           d.closedate AS closed_at, CAST(d.closedate AS DATE) AS closed_date,
           d.lastmodifieddate AS last_modified_at, d.owner_assigned_at,
           CASE WHEN d.closedate IS NOT NULL THEN date_diff('microsecond', d.createdate, d.closedate) / 86400000000.0
                END AS sales_cycle_days,
           d.analytics_latest_source, d.analytics_latest_source_ts, d.analytics_source_data_1, d.primary_company_id,
           d.companies_json, d.line_items_json, d.created_at_raw, d.updated_at_raw, d.extracted_at
    FROM deal_latest d
    LEFT JOIN stage_deal_stages s ON d.pipeline_id = s.pipeline_id AND d.deal_stage_id = s.stage_id
    LEFT JOIN current_owners o ON d.owner_id = o.owner_id
)
SELECT * FROM current_deals
