-- uses: service_checks
SELECT host_name, taken_at::DATE AS snapshot_date, service, count(*) AS snapshots,
       count(*) FILTER (NOT is_open) AS port_closed,
       count(*) FILTER (NOT running) AS process_missing, count(*) FILTER (healthy) AS healthy,
       count(*) FILTER (healthy) / count(*) AS availability
FROM service_checks GROUP BY ALL
