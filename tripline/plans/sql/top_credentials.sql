-- uses: first_cowrie_lines
WITH tried AS (
    SELECT received_at::DATE AS received_date, doc['username'].text AS username,
           doc['password'].text AS password, count(*) AS attempts,
           count(*) FILTER (kind = 'cowrie.login.success') AS successes,
           count(DISTINCT doc['src_ip'].text) AS sources
    FROM first_cowrie_lines WHERE kind IN ('cowrie.login.failed', 'cowrie.login.success')
    GROUP BY ALL
)
SELECT received_date, (row_number() OVER ranking)::INTEGER AS place, * EXCLUDE (received_date)
FROM tried WHERE username IS NOT NULL AND password IS NOT NULL
WINDOW ranking AS (PARTITION BY received_date ORDER BY attempts DESC, username, password)
QUALIFY place <= 10
