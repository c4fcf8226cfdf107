-- uses: geo_enrichment
WITH located AS (
    SELECT event_time::DATE AS event_date, places.country, city, severe, places.source_ip,
           count(*) OVER (PARTITION BY event_date) AS day_events,
           count(city) OVER (PARTITION BY event_date, places.country, city) AS city_events
    FROM events_once JOIN geo_enrichment AS places USING (event_id) WHERE event_time IS NOT NULL
)
SELECT event_date, country, count(*) AS event_count, count(*) FILTER (severe) AS severe_events,
       count(DISTINCT source_ip) AS sources, count(*) / max(day_events) AS day_share,
       first(city ORDER BY city_events DESC, city) AS top_city
FROM located GROUP BY ALL
