-- uses: json_values
-- The asset names of each JSON text.
SELECT body, list(text ORDER BY try_cast(regexp_extract(path, '\d+') AS INTEGER)) AS assets
FROM json_values WHERE regexp_full_match(path, 'assets_affected(\[\d+\])?') AND kind = 'VARCHAR'
GROUP BY body
