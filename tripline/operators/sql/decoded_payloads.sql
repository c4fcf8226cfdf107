-- The payloads as text: well-formed UTF-8 sequences are kept, and any other byte is dropped.
SELECT *, decode(unhex(regexp_replace(
    hex(payload),
    '([0-7].|(?:C[2-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-CEF][89AB].)[89AB].'
    || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].)|..',
    '\1', 'g'))) AS raw_log
FROM syslog_payloads
