-- uses: increases
-- The ticks at which the two standard rules are pending or firing.
WITH rules(alert_name, metric, wanted, seconds, divisor, threshold, hold, alert_severity,
           summary, unit) AS (VALUES
    ('HighThreatEvents', 'security_events_total', 'critical', 300, 300, 10, 120, 'critical',
     'High volume of critical security events', 'critical events/sec (5m)'),
    ('AnomalousIPActivity', 'unique_source_ips', NULL, 3600, 1, 1000, 300, 'warning',
     'Unusual IP activity detected', 'unique source IPs in the last hour')
), breaches AS (
    SELECT *, increase / divisor AS alert_value,
           epoch(tick) - 15 * row_number() OVER (PARTITION BY series ORDER BY tick) AS run
    FROM increases JOIN rules USING (metric, seconds)
    WHERE (wanted IS NULL OR severity = wanted) AND round(increase / divisor, 6) > threshold
), timed AS (
    SELECT *, min(tick) OVER (PARTITION BY series, run) AS active_at FROM breaches
)
SELECT series, tick, alert_name, alert_severity, alert_value,
       if(epoch(tick) - epoch(active_at) >= hold, 'firing', 'pending') AS alert_state,
       active_at, summary,
       printf('%.6f %s', round(alert_value, 6), unit) AS description
FROM timed
