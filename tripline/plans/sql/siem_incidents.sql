-- uses: parsed_messages, siem_docs_conform, listed_indicators
WITH indicators AS (
    SELECT doc['correlation_id'].text AS correlation_id, count(DISTINCT (type, value)) AS pairs
    FROM parsed_messages JOIN listed_indicators USING (body)
    WHERE family = 'siem' AND type IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT correlation_id, count(*) AS document_count, min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       arg_max(lower(severity),
               list_position(['info', 'low', 'medium', 'high', 'critical'], lower(severity)))
           AS severity,
       max(confidence) AS max_confidence,
       list_sort(list_distinct(list(siem_vendor))) AS siem_vendors,
       list_sort(list_distinct(flatten(list(assets_affected)))) AS assets,
       coalesce(max(pairs), 0) AS indicator_count
FROM siem_docs_conform LEFT JOIN indicators USING (correlation_id)
WHERE correlation_id IS NOT NULL GROUP BY correlation_id
