-- Each landed engagement row once per raw id.
SELECT DISTINCT raw_id, stream, extracted_at AT TIME ZONE 'UTC' AS extracted_at, payload FROM raw_engagements
