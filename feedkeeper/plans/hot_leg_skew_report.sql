-- The 20 flight ids with the most roster rows (NULL its own group), their share and legs.
SELECT flight_id, count(*) AS rows,
       count(*) / (SELECT count(*) FROM crew_roster)::DOUBLE AS share,
       count(DISTINCT mm_leg_id) AS legs
FROM crew_roster
GROUP BY flight_id
ORDER BY rows DESC, flight_id ASC NULLS LAST
LIMIT 20
