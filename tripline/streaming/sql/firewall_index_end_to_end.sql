-- uses: firewall_ingest_stream
WITH checked AS (
    SELECT *, (regexp_full_match(source_ip || '.' || destination_ip || '.',
                                 '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){8}')
               AND source_port <= 2147483647 AND destination_port <= 2147483647) IS TRUE AS fits
    FROM firewall_ingest_stream
)
SELECT strftime(event_time, 'firewall-paloalto-%Y.%m') AS index_name, severity,
       count(*) FILTER (fits) AS indexed, count(*) FILTER (NOT fits) AS refused,
       max(event_time) FILTER (fits) AS newest_indexed
FROM checked GROUP BY ALL
