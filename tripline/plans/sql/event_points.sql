-- uses: events_once
WITH timed AS (
    SELECT *, date_trunc('minute', event_time) AS point_time
    FROM events_once WHERE event_time IS NOT NULL
)
SELECT 'events' AS measurement, point_time, source_type, severity,
       NULL::VARCHAR AS threat_type, NULL::VARCHAR AS threat_source, count(*) AS event_count,
       NULL::BIGINT AS threat_count, NULL::DOUBLE AS risk_score
FROM timed GROUP BY point_time, source_type, severity
UNION ALL
SELECT 'threats', point_time, NULL, NULL, event_type, source_type, NULL, count(*), avg(risk_score)
FROM timed WHERE severe OR lower(severity) = 'medium'
GROUP BY point_time, event_type, source_type
