-- Every landed company version typed.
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
