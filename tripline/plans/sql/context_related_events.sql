-- uses: sourced_events
SELECT event_id, source_ip, event_time, count(*) OVER hour_before AS related_events,
       count(*) FILTER (severe) OVER hour_before AS related_severe,
       max(risk_score) OVER hour_before AS max_related_risk,
       (max(struct_pack(event_time, event_id)) OVER hour_before).event_id AS previous_event_id
FROM sourced_events
WINDOW hour_before AS (PARTITION BY source_ip ORDER BY epoch_us(event_time)
                       RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
QUALIFY severe
