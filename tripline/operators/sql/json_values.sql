-- Every value inside the JSON objects of lines and messages, by path, read as each type.
WITH bodies AS (
    SELECT line_text AS body FROM log_lines
    UNION SELECT try(decode(msg_value)) FROM topic_messages
), objects AS MATERIALIZED (
    SELECT body FROM bodies WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), tree AS (
    SELECT body, replace(node.fullkey[3:], '"', '') AS path, node.type AS kind,
           CASE WHEN node.type NOT IN ('OBJECT', 'ARRAY') THEN node.value ->> '$' END AS text
    FROM objects, json_tree(body) AS node
)
SELECT *,
       CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)') THEN try_cast(text AS BIGINT) END
           AS int64,
       try_cast(int64 AS INTEGER) AS int32,
       CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                 AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(
                text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(text AS TIMESTAMPTZ) END AS moment,
       CASE WHEN regexp_full_match(text || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
            THEN text END AS ipv4,
       CASE WHEN ipv4 IS NOT NULL
              OR regexp_full_match(text || ':', '(?i)([0-9a-f]{1,4}:){8}')
              OR regexp_full_match(text, '(?i)(([0-9a-f]{1,4}:)+|:)((:[0-9a-f]{1,4})+|:)')
                 AND len(regexp_extract_all(text, '[^:]+')) < 8
            THEN text END AS address
FROM tree
