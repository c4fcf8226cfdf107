-- One row per snapshot and service.
WITH services(service, port, pattern) AS (VALUES
    ('kafka', 9092, 'kafka'), ('elasticsearch', 9200, 'elasticsearch'),
    ('influxdb', 8086, 'influxd'), ('clickhouse', 9000, 'clickhouse-server'),
    ('neo4j', 7474, 'neo4j'), ('fluent-bit', 2020, 'fluent-bit')
)
SELECT snapshot_id, host_name, taken_at, service,
       (isfinite(cpu_percent) AND cpu_percent > 90
        OR isfinite(memory_percent) AND memory_percent > 90) IS TRUE AS overloaded,
       len([1 FOR probe IN probes IF probe.port = port AND probe.port_open]) > 0 IS TRUE AS is_open,
       len([1 FOR word IN flatten([list_prepend(p.process_name, p.cmdline) FOR p IN processes])
            IF contains(word, pattern)]) > 0 IS TRUE AS running,
       is_open AND running AS healthy
FROM (SELECT DISTINCT * FROM host_snapshots), services
