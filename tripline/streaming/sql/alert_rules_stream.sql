-- uses: rule_alerts
SELECT alert_name, series, active_at, min(tick) FILTER (alert_state = 'firing') AS fired_at,
       max(tick) + INTERVAL 15 SECONDS AS resolved_at, max(alert_value) AS peak_value
FROM rule_alerts GROUP BY ALL
