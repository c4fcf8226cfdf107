-- uses: ipv4_addresses
-- The location of each address that a range holds.
SELECT address, country, city,
       CASE WHEN isfinite(latitude) THEN latitude ELSE 0 END AS latitude,
       CASE WHEN isfinite(longitude) THEN longitude ELSE 0 END AS longitude
FROM ipv4_addresses JOIN geo_ranges ON number BETWEEN ip_start AND ip_end
QUALIFY ip_start = max(ip_start) OVER (PARTITION BY address)
