-- uses: json_values
-- Each JSON object's text with its values as a map by path.
SELECT body,
       map_from_entries(list((path, struct_pack(
           kind, text, int64, int32, number, moment, ipv4, address)))) AS doc
FROM json_values GROUP BY body
