-- uses: sourced_events
WITH loads AS (
    SELECT source_ip, event_time,
           count(*) OVER (PARTITION BY source_ip ORDER BY epoch_us(event_time)
                          RANGE 299999999 PRECEDING) AS sliding,
           count(*) OVER (PARTITION BY source_ip, time_bucket(INTERVAL 5 MINUTES, event_time))
               AS fixed
    FROM sourced_events
)
SELECT source_ip, max(sliding) AS peak_count,
       first(event_time ORDER BY sliding DESC, event_time) AS peak_at,
       max(fixed) AS fixed_window_peak, max(fixed) <= 10 AS missed
FROM loads GROUP BY source_ip HAVING peak_count > 10
