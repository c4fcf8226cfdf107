-- uses: firewall_docs_conform
SELECT event_time::DATE AS event_date, firewall_vendor, rule_name, count(*) AS connections,
       count(*) FILTER (lower(action) IN ('deny', 'drop', 'block')) AS blocked,
       count(threat_category) AS threats, count(DISTINCT source_ip) AS sources,
       sum(bytes_sent)::BIGINT AS bytes_sent, sum(bytes_received)::BIGINT AS bytes_received
FROM firewall_docs_conform WHERE event_time IS NOT NULL AND bad_field IS NULL GROUP BY ALL
