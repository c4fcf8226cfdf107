-- uses: events_once
SELECT event_id, strftime(ingested_at, 'ml-training-%Y-%m') AS index_name,
       ingested_at AS recorded_at,
       CASE WHEN severe THEN 'high' WHEN rank = 3 THEN 'medium' ELSE 'low' END AS threat_level,
       if(threat_level = 'low', 0.4, 0.6)::DOUBLE AS confidence,
       coalesce(event_type, 'unknown') AS attack_category, if(severe, 'high', 'medium') AS priority,
       'Investigate event ' || coalesce(event_type, 'None') || ' from '
           || coalesce(source_ip, 'None')
           AS description
FROM events_once
