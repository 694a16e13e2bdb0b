-- Per crew member: messages, legs, valid flight-date range and sorted distinct names.
SELECT id_no,
       count(DISTINCT messagesequenceid) AS messages,
       count(DISTINCT CASE WHEN flight_id IS NOT NULL AND mm_leg_id IS NOT NULL
                           THEN flight_id || chr(0) || mm_leg_id END) AS legs,
       min(CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(flight_date, '%Y-%m-%d')::DATE END) AS first_date,
       max(CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(flight_date, '%Y-%m-%d')::DATE END) AS last_date,
       list_sort(list_distinct(list(staff_name) FILTER (WHERE staff_name IS NOT NULL))) AS staff_names
FROM crew_roster
WHERE id_no IS NOT NULL
GROUP BY id_no
