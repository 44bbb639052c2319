-- Current state of every product.
WITH stage_products AS (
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
)
SELECT product_id, name AS product_name, status, price, price_eur, createdate AS created_at,
       lastmodifieddate AS last_modified_at, created_at_raw, updated_at_raw, extracted_at
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at_raw DESC NULLS FIRST, extracted_at DESC) AS rn FROM stage_products) WHERE rn = 1)
