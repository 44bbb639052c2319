-- Deals created, won and lost per month on one calendar.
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
deal_versions AS (
    SELECT CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS deal_id, CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
           (j -> 'properties' ->> 'pipeline') AS pipeline_id, (j -> 'properties' ->> 'dealstage') AS deal_stage_id,
           CAST(NULLIF((j -> 'properties' ->> 'hubspot_owner_id'), '') AS BIGINT) AS owner_id,
           coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_is_closed'), '') AS BOOLEAN), false) AS is_closed,
           coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_is_closed_won'), '') AS BOOLEAN), false) AS is_won,
           coalesce(CAST(NULLIF((j -> 'properties' ->> 'hs_is_closed_lost'), '') AS BOOLEAN), false) AS is_lost,
           CAST(NULLIF((j -> 'properties' ->> 'hs_closed_amount_in_home_currency'), '') AS DECIMAL(20, 6)) AS closed_home,
           CAST(NULLIF((j -> 'properties' ->> 'createdate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at, CAST(NULLIF((j -> 'properties' ->> 'closedate'), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closed_at, extracted_at
    FROM (SELECT CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS extracted_at FROM raw_deals)
),
deal_stage_rows AS (
    SELECT p.j ->> 'id' AS pipeline_id, s.value ->> 'id' AS stage_id, s.value ->> 'label' AS stage_label
    FROM (SELECT CAST(payload AS JSON) AS j FROM raw_pipelines WHERE stream = 'deal_pipelines') p,
         json_each(p.j -> 'stages') AS s
),
sales_deals AS (
    SELECT d.deal_id, d.owner_id, o.email AS owner_email, o.first_name AS owner_first_name,
           o.last_name AS owner_last_name, d.deal_stage_id, s.stage_label,
           CASE WHEN d.is_won THEN 'WON' WHEN d.is_lost THEN 'LOST' WHEN d.is_closed THEN 'CLOSED_OTHER'
                ELSE 'OPEN' END AS deal_status,
           d.closed_home, d.created_at, d.closed_at
    FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY updated_at_raw DESC NULLS FIRST,
                                       extracted_at DESC) AS rn FROM deal_versions) d
    LEFT JOIN deal_stage_rows s ON d.pipeline_id = s.pipeline_id AND d.deal_stage_id = s.stage_id
    LEFT JOIN current_owners o ON d.owner_id = o.owner_id
    WHERE d.rn = 1
),
created AS (
    SELECT date_trunc('month', created_at) AS m, count(*) AS n FROM sales_deals WHERE created_at IS NOT NULL GROUP BY 1
),
closed AS (
    SELECT date_trunc('month', closed_at) AS m, count(*) FILTER (WHERE deal_status = 'WON') AS won,
           count(*) FILTER (WHERE deal_status = 'LOST') AS lost
    FROM sales_deals WHERE deal_status IN ('WON', 'LOST') AND closed_at IS NOT NULL GROUP BY 1
)
SELECT coalesce(c.m, x.m) AS month_start, coalesce(c.n, 0) AS deals_created_count,
       coalesce(x.won, 0) AS deals_won_count, coalesce(x.lost, 0) AS deals_lost_count
FROM created c FULL OUTER JOIN closed x ON c.m = x.m
