"""Message broker topic names."""

COWRIE = "honeypot-cowrie"
DIONAEA = "honeypot-dionaea"
PALOALTO = "firewall-paloalto"

# Raw topics, grouped by source type.
HONEYPOT = (COWRIE, DIONAEA, "honeypot-tpot")
FIREWALL = (PALOALTO, "firewall-fortinet", "firewall-pfsense")
SIEM = ("siem-splunk", "siem-elastic", "siem-qradar")
RAW = HONEYPOT + FIREWALL + SIEM

# Topics for derived records.
BURSTS = "processed-security-events"
ENRICHED = "enriched-events"
PREDICTIONS = "ml-predictions"
ALERTS = "alerts-critical"
RESPONSES = "response-actions"

# Topics with upsert semantics: a message replaces earlier messages with the same key.
UPSERTED = (BURSTS, ALERTS)
