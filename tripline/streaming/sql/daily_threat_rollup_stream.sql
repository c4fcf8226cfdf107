-- uses: point_upsert
SELECT point_time::DATE AS threat_date, threat_type, threat_source,
       sum(threat_count)::BIGINT AS total_threats, avg(risk_score) AS avg_risk
FROM point_upsert
WHERE tier = 'hot_data' AND measurement = 'threats'
  AND (threat_count IS NOT NULL OR risk_score IS NOT NULL)
GROUP BY ALL
