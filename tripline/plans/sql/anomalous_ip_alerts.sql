-- uses: rule_alerts
SELECT * FROM rule_alerts WHERE alert_name = 'AnomalousIPActivity'
