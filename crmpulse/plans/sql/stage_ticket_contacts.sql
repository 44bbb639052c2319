-- Ticket to contact links of every landed ticket version.
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS ticket_id, CAST(e AS BIGINT) AS contact_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_tickets ) AS r, UNNEST(from_json(j -> 'contacts', '["VARCHAR"]')) AS u(e)
