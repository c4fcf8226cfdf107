-- uses: json_objects
-- The log lines; doc is null for a line that is no JSON object.
SELECT log_lines.*, trim(line_text, E' \t\r\n') AS trimmed, doc
FROM log_lines LEFT JOIN json_objects ON body = line_text
