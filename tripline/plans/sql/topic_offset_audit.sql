SELECT topic, partition_no, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets,
       max(gap) AS longest_gap
FROM (SELECT *, greatest(0, msg_offset - 1 - lag(msg_offset)
                    OVER (PARTITION BY topic, partition_no ORDER BY msg_offset)) AS gap
      FROM topic_messages)
GROUP BY ALL
