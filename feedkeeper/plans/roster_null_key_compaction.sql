-- Full-key rows unchanged; NULL-key rows collapsed by their 41 text columns.
SELECT messagesequenceid,
       servicetype,
       messagetype,
       senddatetime,
       createdatetime,
       flight_id,
       mm_leg_id,
       flight_date,
       carrier,
       flight_no,
       departure_airport,
       arrival_airport,
       crew_link_line,
       ac_type,
       flight_flag,
       op_time,
       weather_standard,
       fxw_id,
       org_code,
       post,
       prank,
       staff_code,
       staff_name,
       eng_surname,
       eng_name,
       license_no,
       operate,
       board_card_no,
       passport_code,
       visa_code,
       sex,
       birthday,
       nationality,
       mobile_tel,
       p_code,
       id_no,
       rank_no,
       rank_name,
       rec_id,
       fjs_order,
       ts_flag,
       create_time, update_time
FROM crew_roster
WHERE messagesequenceid IS NOT NULL AND flight_id IS NOT NULL AND mm_leg_id IS NOT NULL AND id_no IS NOT NULL
UNION ALL
SELECT messagesequenceid,
       servicetype,
       messagetype,
       senddatetime,
       createdatetime,
       flight_id,
       mm_leg_id,
       flight_date,
       carrier,
       flight_no,
       departure_airport,
       arrival_airport,
       crew_link_line,
       ac_type,
       flight_flag,
       op_time,
       weather_standard,
       fxw_id,
       org_code,
       post,
       prank,
       staff_code,
       staff_name,
       eng_surname,
       eng_name,
       license_no,
       operate,
       board_card_no,
       passport_code,
       visa_code,
       sex,
       birthday,
       nationality,
       mobile_tel,
       p_code,
       id_no,
       rank_no,
       rank_name,
       rec_id,
       fjs_order,
       ts_flag,
       min(create_time) AS create_time, max(update_time) AS update_time
FROM crew_roster
WHERE messagesequenceid IS NULL OR flight_id IS NULL OR mm_leg_id IS NULL OR id_no IS NULL
GROUP BY ALL
