-- uses: point_upsert
SELECT date_trunc('hour', point_time) AS hour_start, source_type, severity,
       avg(event_count) AS mean_events, max(event_count) AS max_events
FROM point_upsert WHERE tier = 'hot_data' AND measurement = 'events' AND event_count IS NOT NULL
GROUP BY ALL
