-- uses: events_once, address_blocks
WITH rated AS (
    SELECT DISTINCT ON (address) * FROM address_blocks JOIN cidr_reputation USING (cidr)
    ORDER BY address, list_position
)
SELECT event_id, source_ip, list_position, if(address IS NULL, 'unknown', reputation) AS reputation,
       coalesce(categories, []) AS categories,
       CASE WHEN address IS NULL THEN 0 WHEN isfinite(confidence) THEN confidence END AS confidence
FROM events_once LEFT JOIN rated ON address = source_ip
