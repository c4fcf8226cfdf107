-- Each stored event once, with its severity's rank and its risk if that is finite.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(risk_score) THEN risk_score END AS risk_score),
       list_position(['info', 'low', 'medium', 'high', 'critical'], lower(severity)) AS rank,
       coalesce(rank >= 4, false) AS severe
FROM raw_events
