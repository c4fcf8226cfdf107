-- uses: sourced_events
WITH days AS (
    SELECT source_ip, event_time::DATE AS event_date, count(*) AS event_count,
           count(DISTINCT event_type) FILTER (event_time = first_shown) AS new_types
    FROM (SELECT *, min(event_time) OVER (PARTITION BY source_ip, event_type) AS first_shown
          FROM sourced_events)
    GROUP BY ALL
)
SELECT source_ip, event_date, event_count,
       coalesce(sum(event_count) OVER week_before, 0)::BIGINT AS prior_week_events,
       (count(*) OVER week_before)::INTEGER AS prior_week_days,
       (event_date - lag(event_date) OVER (PARTITION BY source_ip ORDER BY event_date))::INTEGER
           AS days_since_active,
       new_types::INTEGER AS new_event_types
FROM days
WINDOW week_before AS (PARTITION BY source_ip ORDER BY event_date
                       RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
