-- uses: fleet_health_reports
SELECT snapshot_id, host_name, taken_at AS changed_at,
       lag(overall_status) OVER (PARTITION BY host_name ORDER BY taken_at, snapshot_id)
           AS old_status,
       overall_status AS new_status
FROM fleet_health_reports QUALIFY old_status IS DISTINCT FROM new_status
