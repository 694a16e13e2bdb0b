-- Roster rows with a NULL key part, grouped by their key (NULL equal to NULL).
SELECT messagesequenceid, flight_id, mm_leg_id, id_no,
       count(*) AS rows, min(create_time) AS first_created, max(create_time) AS last_created
FROM crew_roster
WHERE messagesequenceid IS NULL OR flight_id IS NULL OR mm_leg_id IS NULL OR id_no IS NULL
GROUP BY messagesequenceid, flight_id, mm_leg_id, id_no
