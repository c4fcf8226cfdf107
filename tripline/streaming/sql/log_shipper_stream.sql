-- uses: parsed_lines, auth_log_records, firewall_syslog_headers
SELECT 'log_lines' AS origin, line_id AS record_id, 'honeypot.' || feed AS tag,
       doc IS NOT NULL AS parsed, coalesce(doc['timestamp'].moment, received_at) AS event_time,
       coalesce(doc['source_type'].text, 'honeypot') AS source_type,
       coalesce(doc['data_classification'].text, 'security') AS data_classification,
       'honeypot-' || feed AS topic
FROM parsed_lines WHERE feed IN ('cowrie', 'dionaea') AND line_text IS NOT NULL
UNION ALL
SELECT 'log_lines', line_id, 'system.auth', event_time IS NOT NULL,
       coalesce(event_time, received_at), NULL, NULL, NULL
FROM log_lines LEFT JOIN auth_log_records USING (line_id, feed)
WHERE event_time IS NOT NULL OR feed = 'authlog' AND line_text IS NOT NULL
UNION ALL
SELECT 'syslog_payloads', payload_id, 'firewall.paloalto', event_time IS NOT NULL,
       coalesce(event_time, received_at), 'firewall', 'security', 'firewall-paloalto'
FROM syslog_payloads LEFT JOIN firewall_syslog_headers USING (payload_id)
WHERE transport = 'tcp' AND payload IS NOT NULL
