WITH judged AS (
    SELECT *, (point_time < TIMESTAMPTZ '2025-01-15' - to_days(
        CASE tier WHEN 'hot_data' THEN 90 WHEN 'warm_data' THEN 365 WHEN 'cold_data' THEN 2555 END
    )) IS TRUE AS too_old
    FROM measurement_points
)
SELECT tier, measurement, point_time::DATE AS point_date, count(*) FILTER (NOT too_old) AS kept,
       count(*) FILTER (too_old) AS expired, min(point_time) FILTER (NOT too_old) AS oldest_kept
FROM judged GROUP BY ALL
