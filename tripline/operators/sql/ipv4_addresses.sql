-- The valid IPv4 addresses that events and log lines mention, with their numbers.
WITH mentioned AS (
    SELECT unnest([source_ip, destination_ip]) AS address FROM raw_events
    UNION SELECT unnest(regexp_extract_all(line_text, '\d+\.\d+\.\d+\.\d+')) FROM log_lines
)
SELECT address, list_reduce(
    try_cast(string_split(address, '.') AS BIGINT[]), lambda high, low: high * 256 + low) AS number
FROM mentioned WHERE regexp_full_match(address || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
