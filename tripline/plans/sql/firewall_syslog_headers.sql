-- uses: syslog_headers
SELECT record_id AS payload_id, event_time, sender AS device, ident AS log_type, message
FROM syslog_headers WHERE origin = 'syslog_payloads'
