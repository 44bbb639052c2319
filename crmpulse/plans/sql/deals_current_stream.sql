-- Current deal versions as the deal stream leaves them.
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
)
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY updated_at_raw DESC NULLS FIRST, extracted_at DESC) AS rn FROM stage_deals) WHERE rn = 1
