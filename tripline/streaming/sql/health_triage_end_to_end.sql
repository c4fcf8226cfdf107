-- uses: fleet_health_reports
SELECT snapshot_id, host_name, taken_at,
       CASE WHEN isfinite(cpu_percent) THEN cpu_percent END AS cpu_percent,
       CASE WHEN isfinite(memory_percent) THEN memory_percent END AS memory_percent,
       failed_services, overall_status,
       'ml-training-' || strftime(received_at, '%Y-%m') AS index_name,
       'low' AS threat_level, 0.4::DOUBLE AS confidence, 'unknown' AS attack_category,
       'medium' AS priority, 'action_snapshot/' || snapshot_id || '_0' AS action_id
FROM fleet_health_reports
JOIN (SELECT DISTINCT snapshot_id, received_at, cpu_percent, memory_percent FROM host_snapshots)
USING (snapshot_id)
