SELECT event_time::DATE AS event_date, hour(event_time)::INTEGER AS event_hour, source_type,
       event_type, severity, source_ip, destination_ip, country, count(*) AS event_count,
       count(DISTINCT source_ip) AS unique_sources,
       avg(risk_score) FILTER (isfinite(risk_score)) AS risk_score
FROM raw_events WHERE event_time IS NOT NULL GROUP BY ALL
