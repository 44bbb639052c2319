-- One row per stage of every landed ticket pipeline; pipelines without stages give no row.
SELECT j ->> 'id' AS pipeline_id, j ->> 'label' AS pipeline_label, s.value ->> 'id' AS stage_id,
       s.value ->> 'label' AS stage_label,
       coalesce(CAST(NULLIF(s.value -> 'metadata' ->> 'isClosed', '') AS BOOLEAN), false) AS is_closed_stage,
       s.value -> 'metadata' ->> 'ticketState' AS ticket_state,
       CAST(NULLIF(s.value ->> 'displayOrder', '') AS INTEGER) AS display_order, x_at AS extracted_at
FROM (SELECT CAST(payload AS JSON) AS j, extracted_at AT TIME ZONE 'UTC' AS x_at FROM raw_pipelines
      WHERE stream = 'ticket_pipelines') AS p, json_each(p.j -> 'stages') AS s
