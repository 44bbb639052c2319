-- Customer contacts and companies primary on won deals, with a global id.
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
stage_deals AS (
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
)
SELECT 'contact_' || CAST(contact_id AS VARCHAR) AS customer_global_id, 'contact' AS customer_type, contact_id,
       CAST(NULL AS BIGINT) AS company_id, created_at AS first_seen_at
FROM stage_contacts WHERE lower(lifecycle_stage) = 'customer'
UNION ALL
SELECT 'company_' || CAST(primary_company_id AS VARCHAR), 'company', NULL, primary_company_id, min(closedate)
FROM stage_deals WHERE is_won AND primary_company_id IS NOT NULL GROUP BY primary_company_id
