-- uses: service_checks
SELECT snapshot_id, host_name, taken_at,
       coalesce(list(service ORDER BY service) FILTER (NOT is_open), []) AS closed_ports,
       coalesce(list(service ORDER BY service) FILTER (NOT running), []) AS missing_processes,
       coalesce(list(service ORDER BY service) FILTER (NOT healthy), []) AS failed_services,
       CASE WHEN bool_or(overloaded) THEN 'critical' WHEN bool_and(healthy) THEN 'healthy'
            ELSE 'degraded' END AS overall_status
FROM service_checks GROUP BY ALL
