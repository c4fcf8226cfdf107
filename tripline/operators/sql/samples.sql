-- The greatest finite reading of each series and time; us is that time in microseconds.
SELECT metric || '{' || coalesce(array_to_string([
           pair.key || '=' || pair.value
           FOR pair IN list_sort(map_entries(label_set)) IF pair.value <> ''], ','), '') || '}'
           AS series,
       metric, label_set['severity'] AS severity, nullif(label_set['source_ip'], '') AS source_ip,
       nullif(label_set['threat_level'], '') AS threat_level,
       sampled_at, epoch_us(sampled_at) AS us, max(reading) AS reading
FROM metric_samples WHERE isfinite(reading) GROUP BY ALL
