-- uses: first_cowrie_lines
WITH lines AS (
    SELECT doc['session'].text AS session_id, line_id, kind, doc['src_ip'].text AS source_ip,
           doc['input'].text AS typed, coalesce(doc['timestamp'].moment, received_at) AS moment
    FROM first_cowrie_lines
)
SELECT session_id, any_value(source_ip ORDER BY moment, line_id) AS source_ip,
       min(moment) AS started_at, max(moment) AS ended_at, count(*) AS event_count,
       count(*) FILTER (kind = 'cowrie.login.failed') AS failed_logins,
       bool_or(kind = 'cowrie.login.success') IS TRUE AS logged_in,
       bool_or(kind = 'cowrie.session.closed') IS TRUE AS closed,
       coalesce(list(typed ORDER BY moment, line_id)
                    FILTER (kind = 'cowrie.command.input' AND typed IS NOT NULL), []) AS commands
FROM lines WHERE session_id IS NOT NULL GROUP BY session_id
