-- uses: parsed_messages, listed_assets, listed_indicators
SELECT topic, partition_no, msg_offset, doc['timestamp'].moment AS event_time,
       doc['siem_vendor'].text AS siem_vendor, doc['event_type'].text AS event_type,
       doc['severity'].text AS severity, doc['confidence'].number AS confidence,
       doc['correlation_id'].text AS correlation_id, coalesce(assets, []) AS assets_affected,
       coalesce(indicators, 0)::INTEGER AS indicator_count,
       CASE WHEN doc['timestamp'].kind <> 'NULL' AND event_time IS NULL THEN 'timestamp'
            WHEN doc['confidence'].kind <> 'NULL' AND confidence IS NULL THEN 'confidence'
            WHEN any_misfit THEN 'indicators' END AS bad_field
FROM parsed_messages
LEFT JOIN listed_assets USING (body)
LEFT JOIN (SELECT body, count(*) AS indicators, bool_or(misfit) AS any_misfit
           FROM listed_indicators GROUP BY body) USING (body)
WHERE family = 'siem' AND doc IS NOT NULL
