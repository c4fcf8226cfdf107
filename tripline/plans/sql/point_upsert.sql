SELECT tier, measurement, point_time, collector, source_type, severity, threat_type, threat_source,
       write_id, event_count, threat_count,
       CASE WHEN isfinite(risk_score) THEN risk_score END AS risk_score
FROM measurement_points
QUALIFY write_id = max(write_id) OVER (PARTITION BY tier, measurement, point_time, collector,
                                       source_type, severity, threat_type, threat_source)
