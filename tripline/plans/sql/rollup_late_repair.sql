WITH writes AS (
    SELECT *, date_trunc('hour', point_time) AS hour_start,
           written_at >= hour_start + INTERVAL 1 HOUR AS late
    FROM measurement_points WHERE tier = 'hot_data' AND measurement = 'events'
), ranked AS (
    SELECT *, write_id = max(write_id) FILTER (NOT late) OVER same_point AS was_current,
           write_id = max(write_id) OVER same_point AS is_current
    FROM writes
    WINDOW same_point AS (PARTITION BY point_time, collector, source_type, severity, threat_type,
                          threat_source)
)
SELECT hour_start, source_type, severity, count(*) FILTER (late) AS late_writes,
       avg(event_count) FILTER (was_current) AS old_mean,
       max(event_count) FILTER (was_current) AS old_max,
       avg(event_count) FILTER (is_current) AS new_mean,
       max(event_count) FILTER (is_current) AS new_max
FROM ranked GROUP BY ALL HAVING late_writes > 0
