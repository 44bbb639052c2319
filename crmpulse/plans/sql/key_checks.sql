-- The declared not-null and unique key checks on the staged tables.
WITH stage_companies AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS company_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       (j -> 'properties' ->> 'name') AS name,
       NULLIF((j -> 'properties' ->> 'domain'), '') AS domain,
       NULLIF((j -> 'properties' ->> 'country'), '') AS country,
       NULLIF((j -> 'properties' ->> 'industry'), '') AS industry,
       CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS createdate,
       CAST(NULLIF((j -> 'properties' ->> 'hs_lastmodifieddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS lastmodifieddate,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_companies) AS r
),
stage_contacts AS (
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
stage_deal_line_items AS (
SELECT CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS deal_id,
       CAST(replace(li.value ->> '$', '"', '') AS BIGINT) AS line_item_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_deals) d,
     json_each(d.j -> 'line_items') AS li
WHERE json_type(li.value) = 'VARCHAR' AND li.value ->> '$' NOT IN ('', '"')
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
),
stage_form_submissions AS (
SELECT (j ->> 'formId') AS form_id,
       (j ->> 'pageUrl') AS page_url,
       (j ->> 'conversionId') AS conversion_id,
       epoch_ms(CAST(NULLIF((j ->> 'submittedAt'), '') AS BIGINT)) AS submitted_at,
       epoch_ms(CAST(NULLIF((j ->> 'updatedAt'), '') AS BIGINT)) AS updated_at,
       from_json(j -> 'values', '[{"name": "VARCHAR", "value": "VARCHAR"}]') AS values_json,
       list_filter(from_json(j -> 'values', '[{"name": "VARCHAR", "value": "VARCHAR"}]'), lambda a: a.name = 'email')[1].value AS email,
       list_filter(from_json(j -> 'values', '[{"name": "VARCHAR", "value": "VARCHAR"}]'), lambda a: a.name = 'firstname')[1].value AS first_name,
       list_filter(from_json(j -> 'values', '[{"name": "VARCHAR", "value": "VARCHAR"}]'), lambda a: a.name = 'lastname')[1].value AS last_name,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_form_submissions) AS r
),
stage_forms AS (
SELECT (j ->> 'id') AS form_id,
       (j ->> 'name') AS form_name,
       (j ->> 'formType') AS form_type,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
       (j -> 'configuration' ->> 'language') AS language,
       CAST(NULLIF((j -> 'configuration' ->> 'notifyContactOwner'), '') AS BOOLEAN) AS notify_contact_owner,
       CAST(j -> 'configuration' -> 'postSubmitAction' AS VARCHAR) AS post_submit_action_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_forms) AS r
),
stage_goals AS (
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
stage_meeting_companies AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS meeting_id, CAST(e AS BIGINT) AS company_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_engagements WHERE stream = 'engagements_meetings') AS r, UNNEST(from_json(j -> 'companies', '["VARCHAR"]')) AS u(e)
),
stage_meeting_contacts AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS meeting_id, CAST(e AS BIGINT) AS contact_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_engagements WHERE stream = 'engagements_meetings') AS r, UNNEST(from_json(j -> 'contacts', '["VARCHAR"]')) AS u(e)
),
stage_meetings AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS meeting_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       CAST(NULLIF((j -> 'properties' ->> 'hs_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS meeting_timestamp,
       CAST(NULLIF((j -> 'properties' ->> 'hs_meeting_start_time'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS start_time,
       CAST(NULLIF((j -> 'properties' ->> 'hs_meeting_end_time'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS end_time,
       (j -> 'properties' ->> 'hs_meeting_title') AS title,
       (j -> 'properties' ->> 'hs_meeting_body') AS body,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       from_json(j -> 'deals', '["VARCHAR"]') AS deals_json,
       from_json(j -> 'tickets', '["VARCHAR"]') AS tickets_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_engagements) AS r
WHERE stream = 'engagements_meetings'
),
stage_note_tickets AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS note_id, CAST(e AS BIGINT) AS ticket_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_engagements WHERE stream = 'engagements_notes') AS r, UNNEST(from_json(j -> 'tickets', '["VARCHAR"]')) AS u(e)
),
stage_notes AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS note_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       (j -> 'properties' ->> 'hs_note_body') AS body_html,
       (j -> 'properties' ->> 'hs_body_preview') AS body_text,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       from_json(j -> 'deals', '["VARCHAR"]') AS deals_json,
       from_json(j -> 'tickets', '["VARCHAR"]') AS tickets_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_engagements) AS r
WHERE stream = 'engagements_notes'
),
stage_owners AS (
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
),
stage_owners_all AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS owner_id,
       (j ->> 'email') AS email,
       (j ->> 'firstName') AS first_name,
       (j ->> 'lastName') AS last_name,
       stream = 'owners_archived' AS is_archived,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
       CASE WHEN stream = 'owners' THEN CAST(NULLIF((j ->> 'userId'), '') AS BIGINT) END AS user_id,
       CAST(NULLIF((j ->> 'userIdIncludingInactive'), '') AS BIGINT) AS user_id_incl_inactive,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_owners) AS r
WHERE stream IN ('owners', 'owners_archived')
),
stage_owners_archived AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS owner_id,
       (j ->> 'email') AS email,
       (j ->> 'firstName') AS first_name,
       (j ->> 'lastName') AS last_name,
       CAST(NULLIF((j ->> 'archived'), '') AS BOOLEAN) AS archived_flag,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
       CAST(NULLIF((j ->> 'userIdIncludingInactive'), '') AS BIGINT) AS user_id_incl_inactive,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_owners) AS r
WHERE stream = 'owners_archived'
),
stage_products AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS product_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       (j -> 'properties' ->> 'name') AS name,
       NULLIF((j -> 'properties' ->> 'hs_status'), '') AS status,
       CAST(NULLIF((j -> 'properties' ->> 'price'), '') AS DECIMAL(20, 6)) AS price,
       CAST(NULLIF((j -> 'properties' ->> 'hs_price_eur'), '') AS DECIMAL(20, 6)) AS price_eur,
       CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS createdate,
       CAST(NULLIF((j -> 'properties' ->> 'hs_lastmodifieddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS lastmodifieddate,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_products) AS r
),
stage_tasks AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS task_id,
       CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at_raw,
       CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
       (j -> 'properties' ->> 'hs_task_subject') AS subject,
       (j -> 'properties' ->> 'hs_task_type') AS task_type,
       (j -> 'properties' ->> 'hs_task_family') AS task_family,
       (j -> 'properties' ->> 'hs_task_status') AS status,
       (j -> 'properties' ->> 'hs_task_priority') AS priority,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_task_is_completed'), '') AS INTEGER), 0) AS is_completed,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_task_is_overdue'), '') AS BOOLEAN), false) AS is_overdue,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_task_missed_due_date'), '') AS BOOLEAN), false) AS is_missed_due_date,
       CAST(NULLIF((j -> 'properties' ->> 'hs_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS task_timestamp,
       CAST(NULLIF((j -> 'properties' ->> 'hs_task_last_sales_activity_timestamp'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_sales_activity_ts,
       CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       from_json(j -> 'deals', '["VARCHAR"]') AS deals_json,
       from_json(j -> 'tickets', '["VARCHAR"]') AS tickets_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_engagements) AS r
WHERE stream = 'engagements_tasks'
),
stage_ticket_contacts AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS ticket_id, CAST(e AS BIGINT) AS contact_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_tickets ) AS r, UNNEST(from_json(j -> 'contacts', '["VARCHAR"]')) AS u(e)
),
stage_ticket_stages AS (
SELECT j ->> 'id' AS pipeline_id, j ->> 'label' AS pipeline_label, s.value ->> 'id' AS stage_id,
       s.value ->> 'label' AS stage_label,
       coalesce(CAST(NULLIF(s.value -> 'metadata' ->> 'isClosed', '') AS BOOLEAN), false) AS is_closed_stage,
       s.value -> 'metadata' ->> 'ticketState' AS ticket_state,
       CAST(NULLIF(s.value ->> 'displayOrder', '') AS INTEGER) AS display_order, x_at AS extracted_at
FROM (SELECT CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_pipelines
      WHERE stream = 'ticket_pipelines') AS p, json_each(p.j -> 'stages') AS s
),
stage_tickets AS (
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS ticket_id,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF((j ->> 'createdAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS created_at,
       coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_lastmodifieddate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC', CAST(NULLIF((j ->> 'updatedAt'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS updated_at,
       (j -> 'properties' ->> 'subject') AS subject,
       (j -> 'properties' ->> 'content') AS content,
       (j -> 'properties' ->> 'source_type') AS source_type,
       CAST(NULLIF((j -> 'properties' ->> 'closed_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closed_date,
       (j -> 'properties' ->> 'hs_pipeline') AS pipeline_id,
       (j -> 'properties' ->> 'hs_pipeline_stage') AS pipeline_stage_id,
       CAST(NULLIF((j -> 'properties' ->> 'time_to_close'), '') AS BIGINT) AS time_to_close_ms,
       CAST(NULLIF((j -> 'properties' ->> 'created_by'), '') AS BIGINT) AS created_by_contact_id,
       CAST(NULLIF((j -> 'properties' ->> 'hs_primary_company_id'), '') AS BIGINT) AS primary_company_id,
       (j -> 'properties' ->> 'hs_primary_company_name') AS primary_company_name,
       CAST(NULLIF((j -> 'properties' ->> 'hs_last_closed_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_closed_date,
       CAST(NULLIF((j -> 'properties' ->> 'closed_date'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' IS NOT NULL AS is_closed,
       from_json(j -> 'contacts', '["VARCHAR"]') AS contacts_json,
       from_json(j -> 'companies', '["VARCHAR"]') AS companies_json,
       x_at AS extracted_at
FROM (SELECT *, CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_tickets) AS r
),
checks AS (
SELECT 'stage_deals' AS table_name, 'deal_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE deal_id IS NULL) AS failures FROM stage_deals
UNION ALL
SELECT 'stage_products' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM stage_products
UNION ALL
SELECT 'stage_forms' AS table_name, 'form_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE form_id IS NULL) AS failures FROM stage_forms
UNION ALL
SELECT 'stage_form_submissions' AS table_name, 'conversion_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE conversion_id IS NULL) AS failures FROM stage_form_submissions
UNION ALL
SELECT 'stage_meetings' AS table_name, 'meeting_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE meeting_id IS NULL) AS failures FROM stage_meetings
UNION ALL
SELECT 'stage_notes' AS table_name, 'note_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE note_id IS NULL) AS failures FROM stage_notes
UNION ALL
SELECT 'stage_tasks' AS table_name, 'task_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE task_id IS NULL) AS failures FROM stage_tasks
UNION ALL
SELECT 'stage_tickets' AS table_name, 'ticket_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE ticket_id IS NULL) AS failures FROM stage_tickets
UNION ALL
SELECT 'stage_goals' AS table_name, 'goal_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE goal_id IS NULL) AS failures FROM stage_goals
UNION ALL
SELECT 'stage_owners' AS table_name, 'owner_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE owner_id IS NULL) AS failures FROM stage_owners
UNION ALL
SELECT 'stage_contacts' AS table_name, 'contact_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE contact_id IS NULL) AS failures FROM stage_contacts
UNION ALL
SELECT 'stage_companies' AS table_name, 'company_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE company_id IS NULL) AS failures FROM stage_companies
UNION ALL
SELECT 'stage_owners_archived' AS table_name, 'owner_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE owner_id IS NULL) AS failures FROM stage_owners_archived
UNION ALL
SELECT 'stage_owners_all' AS table_name, 'owner_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE owner_id IS NULL) AS failures FROM stage_owners_all
UNION ALL
SELECT 'stage_form_submissions' AS table_name, 'form_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE form_id IS NULL) AS failures FROM stage_form_submissions
UNION ALL
SELECT 'stage_deal_line_items' AS table_name, 'deal_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE deal_id IS NULL) AS failures FROM stage_deal_line_items
UNION ALL
SELECT 'stage_deal_line_items' AS table_name, 'line_item_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE line_item_id IS NULL) AS failures FROM stage_deal_line_items
UNION ALL
SELECT 'stage_meeting_contacts' AS table_name, 'meeting_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE meeting_id IS NULL) AS failures FROM stage_meeting_contacts
UNION ALL
SELECT 'stage_meeting_contacts' AS table_name, 'contact_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE contact_id IS NULL) AS failures FROM stage_meeting_contacts
UNION ALL
SELECT 'stage_meeting_companies' AS table_name, 'meeting_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE meeting_id IS NULL) AS failures FROM stage_meeting_companies
UNION ALL
SELECT 'stage_meeting_companies' AS table_name, 'company_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE company_id IS NULL) AS failures FROM stage_meeting_companies
UNION ALL
SELECT 'stage_note_tickets' AS table_name, 'note_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE note_id IS NULL) AS failures FROM stage_note_tickets
UNION ALL
SELECT 'stage_note_tickets' AS table_name, 'ticket_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE ticket_id IS NULL) AS failures FROM stage_note_tickets
UNION ALL
SELECT 'stage_ticket_contacts' AS table_name, 'ticket_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE ticket_id IS NULL) AS failures FROM stage_ticket_contacts
UNION ALL
SELECT 'stage_ticket_contacts' AS table_name, 'contact_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE contact_id IS NULL) AS failures FROM stage_ticket_contacts
UNION ALL
SELECT 'stage_ticket_stages' AS table_name, 'pipeline_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE pipeline_id IS NULL) AS failures FROM stage_ticket_stages
UNION ALL
SELECT 'stage_ticket_stages' AS table_name, 'stage_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE stage_id IS NULL) AS failures FROM stage_ticket_stages
UNION ALL
SELECT 'stage_deals', 'deal_id', 'unique', (SELECT count(*) FROM (SELECT deal_id FROM stage_deals WHERE deal_id IS NOT NULL GROUP BY deal_id HAVING count(*) > 1))
UNION ALL
SELECT 'stage_products', 'product_id', 'unique', (SELECT count(*) FROM (SELECT product_id FROM stage_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
UNION ALL
SELECT 'stage_forms', 'form_id', 'unique', (SELECT count(*) FROM (SELECT form_id FROM stage_forms WHERE form_id IS NOT NULL GROUP BY form_id HAVING count(*) > 1))
UNION ALL
SELECT 'stage_form_submissions', 'conversion_id', 'unique', (SELECT count(*) FROM (SELECT conversion_id FROM stage_form_submissions WHERE conversion_id IS NOT NULL GROUP BY conversion_id HAVING count(*) > 1))
UNION ALL
SELECT 'stage_meetings', 'meeting_id', 'unique', (SELECT count(*) FROM (SELECT meeting_id FROM stage_meetings WHERE meeting_id IS NOT NULL GROUP BY meeting_id HAVING count(*) > 1))
UNION ALL
SELECT 'stage_notes', 'note_id', 'unique', (SELECT count(*) FROM (SELECT note_id FROM stage_notes WHERE note_id IS NOT NULL GROUP BY note_id HAVING count(*) > 1))
UNION ALL
SELECT 'stage_tasks', 'task_id', 'unique', (SELECT count(*) FROM (SELECT task_id FROM stage_tasks WHERE task_id IS NOT NULL GROUP BY task_id HAVING count(*) > 1))
UNION ALL
SELECT 'stage_tickets', 'ticket_id', 'unique', (SELECT count(*) FROM (SELECT ticket_id FROM stage_tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1))
UNION ALL
SELECT 'stage_goals', 'goal_id', 'unique', (SELECT count(*) FROM (SELECT goal_id FROM stage_goals WHERE goal_id IS NOT NULL GROUP BY goal_id HAVING count(*) > 1))
UNION ALL
SELECT 'stage_owners', 'owner_id', 'unique', (SELECT count(*) FROM (SELECT owner_id FROM stage_owners WHERE owner_id IS NOT NULL GROUP BY owner_id HAVING count(*) > 1))
UNION ALL
SELECT 'stage_contacts', 'contact_id', 'unique', (SELECT count(*) FROM (SELECT contact_id FROM stage_contacts WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING count(*) > 1))
UNION ALL
SELECT 'stage_companies', 'company_id', 'unique', (SELECT count(*) FROM (SELECT company_id FROM stage_companies WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) > 1))
)
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM checks
