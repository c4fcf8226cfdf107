-- uses: parsed_lines, decoded_payloads, firewall_ingest_stream
WITH outcomes AS (
    SELECT 'honeypot' AS producer, line_id AS id, received_at::DATE AS received_date,
           CASE WHEN coalesce(trimmed, '') = '' THEN 'empty'
                WHEN doc IS NULL THEN 'not_object' ELSE 'accepted' END AS outcome
    FROM parsed_lines WHERE feed = 'cowrie'
    UNION ALL
    SELECT 'firewall', payload_id, received_at::DATE,
           CASE WHEN coalesce(trim(raw_log, E' \t\r\n'), '') = '' THEN 'empty'
                WHEN raw_log NOT ILIKE '%paloalto%' THEN 'other_vendor'
                WHEN payload_id IN (SELECT payload_id FROM firewall_ingest_stream) THEN 'accepted'
                ELSE 'no_match' END
    FROM decoded_payloads WHERE transport = 'udp'
)
SELECT producer, received_date, outcome, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY producer, received_date) AS share,
       min(id) AS first_id
FROM outcomes GROUP BY producer, received_date, outcome
