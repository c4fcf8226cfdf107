-- uses: events_once
WITH hours AS (
    SELECT source_type, date_trunc('hour', event_time) AS hour_start, count(*) AS event_count
    FROM events_once WHERE source_type IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT judged.* EXCLUDE (earlier_hour), avg(coalesce(earlier.event_count, 0)) AS baseline_mean,
           stddev_pop(coalesce(earlier.event_count, 0)) AS baseline_stddev
    FROM (SELECT *, hour_start - to_hours(unnest(range(1, 169))) AS earlier_hour FROM hours)
        AS judged
    LEFT JOIN hours AS earlier
      ON earlier.source_type = judged.source_type AND earlier.hour_start = earlier_hour
    GROUP BY ALL
)
SELECT *, (event_count - baseline_mean) / nullif(baseline_stddev, 0) AS score,
       round(score, 6) > 3 IS TRUE AS anomalous
FROM baselines
