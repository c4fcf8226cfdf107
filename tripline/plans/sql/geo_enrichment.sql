-- uses: events_once, address_locations
SELECT event_id, source_ip, address IS NOT NULL AS located, places.country, city, latitude,
       longitude
FROM events_once LEFT JOIN address_locations AS places ON address = source_ip
