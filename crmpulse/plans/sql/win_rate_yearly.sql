-- Won and lost deals per closing year and the win rate, over current deal rows
-- (a deal repeats once per landed copy of its pipeline stage).
WITH deal_rows AS (
    SELECT
        CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS deal_id,
        CAST(NULLIF(j ->> 'updatedAt', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at_raw,
        j -> 'properties' ->> 'pipeline' AS pipeline_id,
        j -> 'properties' ->> 'dealstage' AS deal_stage_id,
        coalesce(CAST(NULLIF(j -> 'properties' ->> 'hs_is_closed', '') AS BOOLEAN), false) AS is_closed,
        coalesce(CAST(NULLIF(j -> 'properties' ->> 'hs_is_closed_won', '') AS BOOLEAN), false) AS is_won,
        coalesce(CAST(NULLIF(j -> 'properties' ->> 'hs_is_closed_lost', '') AS BOOLEAN), false) AS is_lost,
        CAST(NULLIF(j -> 'properties' ->> 'closedate', '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closed_at,
        extracted_at
    FROM (SELECT CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS extracted_at FROM raw_deals)
),
current_deals AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_id
                                     ORDER BY updated_at_raw DESC NULLS FIRST, extracted_at DESC) AS rn
        FROM deal_rows)
    WHERE rn = 1
),
stages AS (
    SELECT j ->> 'id' AS pipeline_id, s.value ->> 'id' AS stage_id
    FROM (SELECT CAST(payload AS JSON) AS j FROM raw_pipelines WHERE stream = 'deal_pipelines') p,
         json_each(p.j -> 'stages') AS s
),
deal_rows_staged AS (
    SELECT d.*, CASE WHEN is_won THEN 'WON' WHEN is_lost THEN 'LOST'
                     WHEN is_closed THEN 'CLOSED_OTHER' ELSE 'OPEN' END AS deal_status
    FROM current_deals d
    LEFT JOIN stages s ON d.pipeline_id = s.pipeline_id AND d.deal_stage_id = s.stage_id
)
SELECT date_trunc('year', closed_at) AS year_start,
       count(*) FILTER (WHERE deal_status = 'WON') AS won_count,
       count(*) FILTER (WHERE deal_status = 'LOST') AS lost_count,
       count(*) AS total_considered,
       CAST(count(*) FILTER (WHERE deal_status = 'WON') AS DOUBLE) / count(*) AS win_rate
FROM deal_rows_staged
WHERE deal_status IN ('WON', 'LOST') AND closed_at IS NOT NULL
GROUP BY 1
