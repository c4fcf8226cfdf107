-- uses: sourced_events
SELECT source_ip, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(*) AS event_count, last(event_type ORDER BY event_time, event_id) AS last_event_type,
       arg_max(lower(severity), rank) AS severity, max(risk_score) AS max_risk,
       list_sort(list_distinct(list(source_type))) AS source_types
FROM sourced_events GROUP BY source_ip
