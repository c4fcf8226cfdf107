-- uses: events_once
-- The events that have a source and a time.
SELECT * FROM events_once WHERE source_ip IS NOT NULL AND event_time IS NOT NULL
