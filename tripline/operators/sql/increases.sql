-- uses: samples
-- Each series' growth at each tick over the trailing 300 and 3,600 seconds.
WITH paired AS (
    SELECT *, lag(reading) OVER by_time AS reading_before, lag(us) OVER by_time AS us_before,
           dense_rank() OVER (ORDER BY series) AS series_no
    FROM samples WINDOW by_time AS (PARTITION BY series ORDER BY us)
), seen AS (
    SELECT *, unnest(range((us + 14999999) // 15000000 * 15000000, us + seconds * 1000000::BIGINT,
                           15000000)) AS tick_us
    FROM (SELECT *, unnest([300, 3600]) AS seconds FROM paired)
), spans AS (
    SELECT series_no, seconds, tick_us, tick_us - seconds * 1000000::BIGINT AS start_us,
           count(*) AS n, min(us) AS first_us, max(us) AS last_us,
           arg_min(reading, us) AS first_reading,
           arg_max(reading, us) - arg_min(reading, us) + coalesce(sum(reading_before) FILTER (
               reading < reading_before AND us_before > tick_us - seconds * 1000000::BIGINT), 0)
               AS delta
    FROM seen GROUP BY series_no, seconds, tick_us
), edges AS (
    SELECT *, last_us - first_us AS span, span / (n - 1) AS mean,
           if((first_us - start_us) * 10 * (n - 1) >= 11 * span, mean / 2, first_us - start_us)
               AS head,
           if((tick_us - last_us) * 10 * (n - 1) >= 11 * span, mean / 2, tick_us - last_us) AS tail,
           if(delta > 0 AND first_reading >= 0, least(head, span * first_reading / delta), head)
               AS capped_head
    FROM spans WHERE n >= 2
)
SELECT series, metric, severity, source_ip, seconds, make_timestamptz(tick_us) AS tick,
       n AS sample_count, delta * (span + capped_head + tail) / span AS increase
FROM edges JOIN (SELECT DISTINCT series_no, series, metric, severity, source_ip FROM paired)
USING (series_no)
