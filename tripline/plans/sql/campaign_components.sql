-- uses: parsed_messages, listed_indicators
WITH RECURSIVE docs AS (
    SELECT body, doc['correlation_id'].text AS incident FROM parsed_messages
    WHERE family = 'siem' AND incident IS NOT NULL
), held AS (
    SELECT DISTINCT incident, type, value FROM docs JOIN listed_indicators USING (body)
    WHERE confidence >= 0.5
), neighbours AS (
    SELECT DISTINCT a.incident AS one, b.incident AS other
    FROM held AS a JOIN held AS b USING (type, value)
), connected(correlation_id, origin) AS (
    SELECT incident, incident FROM docs
    UNION
    SELECT other, origin FROM connected JOIN neighbours ON one = correlation_id WHERE origin < other
)
SELECT correlation_id, min(origin) AS campaign_id,
       count(*) OVER (PARTITION BY min(origin)) AS campaign_size
FROM connected GROUP BY correlation_id
