-- uses: honeypot_docs_conform
SELECT topic, partition_no, msg_offset, event_time, source_ip,
       len([1 FOR word IN words IF word IN ('wget', 'chmod')])::INTEGER AS term_hits
FROM (SELECT *, [lower(word) FOR word IN regexp_extract_all(raw_log, '[A-Za-z0-9]+')] AS words
      FROM honeypot_docs_conform WHERE bad_field IS NULL)
WHERE list_has_all(words, ['wget', 'chmod'])
