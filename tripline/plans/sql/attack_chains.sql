-- uses: chain_events
WITH chains AS (
    SELECT source_ip, started_at, count(*) AS event_count, max(event_time) AS ended_at,
           list(event_type ORDER BY event_time, event_id) AS steps,
           arg_max(lower(severity), rank) AS severity,
           list_sort(list_distinct(list(destination_ip))) AS affected_assets
    FROM chain_events GROUP BY ALL
), used AS (
    SELECT source_ip, started_at, list_sort(list_distinct(list(technique_id))) AS techniques
    FROM chain_events LEFT JOIN technique_map USING (event_type) GROUP BY ALL
)
SELECT source_ip, started_at, sha256(source_ip || '@' || epoch_us(started_at))[:32] AS chain_id,
       event_count,
       list_filter(steps, lambda step,
           place: step IS NOT NULL AND list_position(steps, step) = place)
           AS attack_sequence,
       techniques, severity,
       (epoch_us(ended_at) - epoch_us(started_at)) // 60000000 AS duration_minutes, affected_assets
FROM chains JOIN used USING (source_ip, started_at)
