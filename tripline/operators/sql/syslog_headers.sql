-- uses: decoded_payloads
-- The header of each TCP payload and authentication line that has one, timed in the nearest year.
WITH split AS (
    SELECT 'syslog_payloads' AS origin, payload_id AS record_id, received_at, regexp_extract(
        raw_log, '^(\w{3}\s+\d{1,2}\s+\d{2}:\d{2}:\d{2})\s+(\S+)\s+(\w+):\s*(.*)',
        ['stamp', 'sender', 'ident', 'message']) AS header
    FROM decoded_payloads WHERE transport = 'tcp'
    UNION ALL
    SELECT 'log_lines', line_id, received_at, regexp_extract(
        trim(line_text, E' \t\r\n'),
        '^(\w{3}\s+\d{1,2}\s+\d{2}:\d{2}:\d{2})\s+(\S+)\s+(\S+):\s*(.*)',
        ['stamp', 'sender', 'ident', 'message'])
    FROM log_lines WHERE feed = 'authlog'
), candidates AS (
    SELECT *, try_strptime(
        (year(received_at) + unnest([-1, 0, 1])) || ' ' || header.stamp, '%Y %b %d %H:%M:%S'
    )::TIMESTAMPTZ AS stated
    FROM split WHERE header.stamp <> ''
)
SELECT origin, record_id, coalesce(stated, received_at) AS event_time,
       header.sender, header.ident, header.message
FROM candidates
QUALIFY row_number() OVER (PARTITION BY origin, record_id
                           ORDER BY abs(epoch_us(stated) - epoch_us(received_at)), stated) = 1
