-- uses: json_objects
-- Each message once; doc is null for one that is no JSON object.
SELECT messages.*, body, doc,
       CASE WHEN topic IN ('honeypot-cowrie', 'honeypot-dionaea', 'honeypot-tpot',
                           'firewall-paloalto', 'firewall-fortinet', 'firewall-pfsense',
                           'siem-splunk', 'siem-elastic', 'siem-qradar')
            THEN split_part(topic, '-', 1) END AS family
FROM (SELECT DISTINCT * FROM topic_messages) AS messages
LEFT JOIN json_objects ON body = try(decode(msg_value))
