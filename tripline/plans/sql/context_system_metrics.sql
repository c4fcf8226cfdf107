-- uses: events_once
SELECT DISTINCT ON (event_id) event_id, event_time, snapshot_id, host_name, taken_at,
       CASE WHEN isfinite(cpu_percent) THEN cpu_percent END AS cpu_percent,
       CASE WHEN isfinite(memory_percent) THEN memory_percent END AS memory_percent
FROM events_once LEFT JOIN host_snapshots
  ON host_ip = destination_ip AND taken_at <= event_time
 AND taken_at > event_time - INTERVAL 5 MINUTES
WHERE event_time IS NOT NULL AND destination_ip IN (SELECT host_ip FROM host_snapshots)
ORDER BY event_id, taken_at DESC, snapshot_id DESC
