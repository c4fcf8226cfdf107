-- uses: context_related_events, context_historical_patterns, context_network
-- uses: context_system_metrics, reputation_lookup
SELECT event_id, e.event_time, e.source_ip, e.destination_ip, event_type, related_events,
       related_severe, prior_week_events, days_since_active, asset_key, subnet, firewalls,
       cpu_percent, memory_percent, reputation, categories
FROM sourced_events AS e
JOIN context_related_events USING (event_id)
JOIN context_network USING (event_id)
JOIN reputation_lookup USING (event_id)
LEFT JOIN context_system_metrics USING (event_id)
JOIN context_historical_patterns AS days
  ON days.source_ip = e.source_ip AND days.event_date = e.event_time::DATE
