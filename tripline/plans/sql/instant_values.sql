-- uses: samples
SELECT series, make_timestamptz(tick_us) AS tick, max(sampled_at) AS sampled_at,
       arg_max(reading, us) AS reading
FROM (SELECT *, unnest(range((us + 14999999) // 15000000 * 15000000, us + 300000000, 15000000))
                    AS tick_us
      FROM samples)
GROUP BY ALL
