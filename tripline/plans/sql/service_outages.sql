-- uses: service_checks
WITH runs AS (
    SELECT *, count(*) FILTER (healthy) OVER (in_order ROWS UNBOUNDED PRECEDING) AS run,
           min(taken_at) FILTER (healthy)
               OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
    FROM service_checks
    WINDOW in_order AS (PARTITION BY host_name, service ORDER BY taken_at, snapshot_id)
)
SELECT first(snapshot_id ORDER BY taken_at, snapshot_id) AS first_snapshot_id, service, host_name,
       min(taken_at) AS started_at, recovered_at, count(*) AS failed_snapshots,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS outage_seconds
FROM runs WHERE NOT healthy GROUP BY host_name, service, run, recovered_at
