SELECT event_time::DATE AS event_date, source_type,
       count(DISTINCT (hour(event_time), event_type, severity, source_ip, destination_ip, country))
           AS summary_rows,
       count(*) AS event_count, avg(risk_score) FILTER (isfinite(risk_score)) AS risk_score
FROM raw_events
WHERE event_time IS NOT NULL
  AND (strftime(event_time, '%Y-%m') = '2024-12' OR ingested_at < '2025-01-02')
GROUP BY ALL
