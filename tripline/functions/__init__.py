"""Column expressions for log text, JSON, IP addresses, timestamps and severities."""
