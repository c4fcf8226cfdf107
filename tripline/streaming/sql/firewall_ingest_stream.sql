-- uses: decoded_payloads
WITH matched AS (
    SELECT *, unnest(regexp_extract(
        raw_log,
        '\w{3}\s+\d{1,2}\s+\d{2}:\d{2}:\d{2}\s+(\S+)\s+(\w+):\s*'
        || '.*src=(\d+\.\d+\.\d+\.\d+)\s+.*dst=(\d+\.\d+\.\d+\.\d+)\s+'
        || '.*sport=(\d+)\s+.*dport=(\d+)\s+.*action=(\w+)',
        ['device', 'log_type', 'source_ip', 'destination_ip', 'sport', 'dport', 'action']))
    FROM decoded_payloads WHERE transport = 'udp' AND raw_log ILIKE '%paloalto%'
)
SELECT payload_id, received_at AS event_time, 'paloalto' AS firewall_vendor, device, log_type,
       source_ip, destination_ip, try_cast(sport AS BIGINT) AS source_port,
       try_cast(dport AS BIGINT) AS destination_port, action,
       CASE WHEN lower(action) IN ('deny', 'drop', 'block') THEN 'medium'
            WHEN lower(action) IN ('allow', 'permit') THEN 'low' ELSE 'info' END AS severity,
       raw_log
FROM matched WHERE device <> ''
