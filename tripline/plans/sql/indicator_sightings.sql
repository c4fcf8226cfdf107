-- uses: parsed_messages, listed_indicators, events_once
WITH reported AS (
    SELECT value AS address, min(appended_at) AS reported_at
    FROM parsed_messages JOIN listed_indicators USING (body)
    WHERE family = 'siem' AND type = 'ip' AND value IS NOT NULL AND confidence >= 0.5 GROUP BY ALL
)
SELECT address, reported_at, count(event_id) AS sightings,
       count(*) FILTER (source_ip = address) AS as_source,
       count(*) FILTER (destination_ip = address) AS as_destination,
       count(*) FILTER (event_time < reported_at) AS earlier_sightings,
       min(event_time) AS first_sighting, max(event_time) AS last_sighting
FROM reported
LEFT JOIN (SELECT *, unnest(list_distinct([source_ip, destination_ip])) AS address FROM events_once)
USING (address)
GROUP BY address, reported_at
