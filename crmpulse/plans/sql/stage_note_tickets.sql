-- Note to ticket links of every landed note version.
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS note_id, CAST(e AS BIGINT) AS ticket_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_engagements WHERE stream = 'engagements_notes') AS r, UNNEST(from_json(j -> 'tickets', '["VARCHAR"]')) AS u(e)
