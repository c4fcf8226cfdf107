-- uses: syslog_headers, parsed_lines
SELECT record_id AS line_id, 'authlog' AS feed, event_time, sender AS host, ident, message
FROM syslog_headers WHERE origin = 'log_lines'
UNION ALL
SELECT line_id, feed,
       CASE WHEN doc['__REALTIME_TIMESTAMP'].int64 BETWEEN -62135596800000000 AND 253402300799999999
            THEN make_timestamptz(doc['__REALTIME_TIMESTAMP'].int64) ELSE received_at END,
       doc['_HOSTNAME'].text, NULL, doc['MESSAGE'].text
FROM parsed_lines WHERE feed = 'journal' AND doc['_SYSTEMD_UNIT'].text = 'ssh.service'
