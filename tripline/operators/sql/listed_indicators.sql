-- uses: json_values, json_objects
-- The indicator objects of each JSON text.
SELECT body, coalesce(try_cast(regexp_extract(path, '\d+') AS INTEGER), 0) AS place,
       doc[path || '.type'].text AS type, doc[path || '.value'].text AS value,
       doc[path || '.confidence'].number AS confidence,
       doc[path || '.confidence'].kind <> 'NULL' AND confidence IS NULL AS misfit
FROM json_values JOIN json_objects USING (body)
WHERE regexp_full_match(path, 'indicators(\[\d+\])?') AND kind = 'OBJECT'
