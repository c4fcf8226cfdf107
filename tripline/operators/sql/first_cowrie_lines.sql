-- uses: parsed_lines
-- The shell honeypot's JSON lines, each text at its first receipt.
SELECT *, lower(doc['eventid'].text) AS kind
FROM parsed_lines WHERE feed = 'cowrie' AND doc IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY trimmed)
