-- Sales-quota targets spread evenly over the months their period touches.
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
months AS (
    SELECT goal_id, goal_name, goal_type, owner_id, target_amount_home_currency AS target,
           CAST(unnest(generate_series(date_trunc('month', start_datetime), date_trunc('month', end_datetime),
                                       INTERVAL 1 MONTH)) AS DATE) AS goal_month
    FROM stage_goals
    WHERE goal_type = 'sales_quota' AND start_datetime IS NOT NULL AND end_datetime IS NOT NULL
      AND target_amount_home_currency IS NOT NULL AND start_datetime <= end_datetime
)
SELECT goal_id, goal_name, goal_type, owner_id, goal_month,
       CAST(target AS DOUBLE) / count(*) OVER (PARTITION BY goal_id) AS monthly_target_amount
FROM months
