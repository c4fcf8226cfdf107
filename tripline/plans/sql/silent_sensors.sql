SELECT host_name, feed, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY host_name, feed ORDER BY received_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, table_end)) - epoch_us(received_at)) / 3.6e9 AS silent_hours
FROM (SELECT DISTINCT host_name, feed, received_at, max(received_at) OVER () AS table_end
      FROM log_lines)
WHERE host_name IS NOT NULL QUALIFY silent_hours > 24
