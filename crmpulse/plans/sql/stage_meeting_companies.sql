-- Meeting to company links of every landed meeting version.
SELECT CAST(NULLIF((j ->> 'id'), '') AS BIGINT) AS meeting_id, CAST(e AS BIGINT) AS company_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_engagements WHERE stream = 'engagements_meetings') AS r, UNNEST(from_json(j -> 'companies', '["VARCHAR"]')) AS u(e)
