-- uses: point_upsert, event_points
WITH hot AS (
    SELECT *, point_time >= TIMESTAMPTZ '2025-01-15' - INTERVAL 90 DAY AS is_left
    FROM (SELECT * FROM point_upsert WHERE tier = 'hot_data' UNION ALL BY NAME FROM event_points)
),
rollups AS (
    SELECT 'hourly_events' AS measurement, date_trunc('hour', point_time) AS period_start,
           source_type, severity, avg(event_count) AS mean_events, max(event_count) AS max_events,
           count(*) FILTER (is_left) AS points_left
    FROM hot WHERE measurement = 'events' AND event_count IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'daily_threats' AS measurement, date_trunc('day', point_time) AS period_start,
           threat_type, threat_source, sum(threat_count)::BIGINT AS total_threats,
           avg(risk_score) AS avg_risk, count(*) FILTER (is_left) AS points_left
    FROM hot WHERE measurement = 'threats' AND (threat_count IS NOT NULL OR risk_score IS NOT NULL)
    GROUP BY ALL
)
SELECT measurement, period_start, source_type, severity, threat_type, threat_source, mean_events,
       max_events, total_threats, avg_risk, points_left
FROM rollups WHERE period_start >= TIMESTAMPTZ '2025-01-15' - INTERVAL 365 DAY
