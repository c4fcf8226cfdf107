-- uses: unified_event_load_stream
SELECT event_time::DATE AS event_date, hour(event_time)::INTEGER AS event_hour, source_type,
       event_type, severity, source_ip, destination_ip, country, count(*) AS event_count,
       count(DISTINCT source_ip) AS unique_sources
FROM unified_event_load_stream GROUP BY ALL
