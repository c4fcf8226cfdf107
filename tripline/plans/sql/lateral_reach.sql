-- uses: links
WITH RECURSIVE reached(asset_key, hops, entry_key) USING KEY (asset_key) AS (
    SELECT DISTINCT src, 0, src FROM links
    WHERE kind = 'Asset DEPLOYED_IN Subnet'
      AND dst IN (SELECT dst FROM links WHERE kind = 'Honeypot DEPLOYED_IN Subnet')
    UNION ALL
    SELECT dst, min(hops) + 1, min(entry_key)
    FROM reached JOIN links ON src = asset_key AND kind = 'Asset CONNECTS_TO Asset'
    WHERE dst NOT IN (SELECT asset_key FROM recurring.reached)
    GROUP BY dst
)
SELECT * FROM reached
