-- uses: attack_chains
-- Patterns grow by one step at a time; only a frequent one can have a frequent extension.
WITH RECURSIVE grown AS (
    SELECT []::VARCHAR[] AS steps, attack_sequence AS rest, count(*) OVER () AS total
    FROM attack_chains
    UNION ALL
    SELECT list_append(steps, rest[place]), rest[place + 1:], total
    FROM (SELECT *, unnest(generate_series(1, len(rest))) AS place FROM grown)
    QUALIFY count(*) OVER (PARTITION BY steps, rest[place]) >= greatest(2, total * 0.02)
)
SELECT array_to_string(steps, '>') AS pattern, len(steps)::INTEGER AS pattern_length,
       count(*) AS chains, count(*) / max(total) AS support
FROM grown WHERE len(steps) >= 2 GROUP BY steps
