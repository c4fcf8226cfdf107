-- uses: parsed_messages, listed_indicators
SELECT topic, partition_no, msg_offset, place AS indicator_no,
       doc['correlation_id'].text AS correlation_id, type AS indicator_type,
       value AS indicator_value, confidence
FROM parsed_messages JOIN listed_indicators USING (body)
WHERE family = 'siem' AND type IN ('ip', 'domain') AND confidence >= 0.5
