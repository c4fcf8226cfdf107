-- uses: increases
SELECT series, tick, sample_count, increase
FROM increases WHERE metric IN ('security_events_total', 'unique_source_ips') AND seconds = 3600
