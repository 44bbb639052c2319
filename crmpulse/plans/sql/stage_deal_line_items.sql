-- Deal to line-item links of every landed deal row.
SELECT CAST(NULLIF(j ->> 'id', '') AS BIGINT) AS deal_id,
       CAST(replace(li.value ->> '$', '"', '') AS BIGINT) AS line_item_id
FROM (SELECT CAST(payload AS JSON) AS j FROM raw_deals) d,
     json_each(d.j -> 'line_items') AS li
WHERE json_type(li.value) = 'VARCHAR' AND li.value ->> '$' NOT IN ('', '"')
