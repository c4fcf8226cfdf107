-- uses: auth_log_records
WITH logins AS (
    SELECT *, unnest(regexp_extract(
        message, '^(Failed|Accepted) \S+ for (?:invalid user )?(\S+) from (\S+) port',
        ['outcome', 'username', 'source_ip']))
    FROM (SELECT event_time, host, message, min(line_id) AS line_id
          FROM auth_log_records GROUP BY ALL)
)
SELECT a.line_id, a.event_time, host, source_ip, a.username, count(*) AS failures,
       count(DISTINCT f.username) AS users_tried, min(f.event_time) AS first_failure
FROM logins AS a JOIN logins AS f USING (host, source_ip)
WHERE a.outcome = 'Accepted' AND f.outcome = 'Failed'
  AND f.event_time BETWEEN a.event_time - INTERVAL 10 MINUTES AND a.event_time
GROUP BY ALL HAVING count(*) >= 5
