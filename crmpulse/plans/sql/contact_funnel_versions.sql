-- Stage-based funnel fields on every staged contact version.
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
f AS (
    SELECT *, coalesce(lifecycle_stage IN ('lead', 'marketingqualifiedlead', 'salesqualifiedlead', 'opportunity',
                                           'customer'), false) AS lead_or_more
    FROM stage_contacts
)
SELECT contact_id, email, first_name, last_name, country, lifecycle_stage, lead_status, marketable_status, owner_id,
       created_at, updated_at, lifecyclestage_lead_date, lifecyclestage_opportunity_date, lifecyclestage_customer_date,
       coalesce(lifecyclestage_lead_date, CASE WHEN lead_or_more THEN created_at END) AS lead_date,
       CAST(date_trunc('month', coalesce(lifecyclestage_lead_date, CASE WHEN lead_or_more THEN created_at END)) AS DATE)
           AS lead_month,
       lifecyclestage_customer_date AS customer_date,
       CAST(date_trunc('year', lifecyclestage_customer_date) AS DATE) AS customer_year,
       lead_or_more AS is_lead_or_more, coalesce(lifecycle_stage = 'customer', false) AS is_customer,
       analytics_source, analytics_first_url, analytics_first_referrer, num_page_views, num_visits,
       first_analytics_ts, last_analytics_ts, first_touch_campaign, last_touch_campaign, companies_json, extracted_at
FROM f
