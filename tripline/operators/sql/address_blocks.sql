-- uses: ipv4_addresses
-- Each address with every valid block of the reputation list or a subnet that holds it.
WITH written AS (
    SELECT cidr FROM cidr_reputation UNION SELECT props['cidr'] FROM graph_nodes
), blocks AS MATERIALIZED (
    SELECT cidr, 1::BIGINT << (32 - split_part(cidr, '/', 2)::INTEGER) AS size, list_reduce(
        string_split(split_part(cidr, '/', 1), '.')::BIGINT[], lambda high, low: high * 256 + low
    ) AS base
    FROM written
    WHERE regexp_full_match(replace(cidr, '/', './'),
                            '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}/(3[0-2]|[12]?\d)')
)
SELECT address, cidr, size
FROM ipv4_addresses JOIN blocks ON number BETWEEN base AND base + size - 1
WHERE base % size = 0
