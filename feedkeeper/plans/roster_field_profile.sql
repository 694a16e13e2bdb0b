-- Per roster text column: rows, NULLs, distinct non-NULL values, greatest length.
SELECT 'messagesequenceid' AS column_name, count(*) AS rows, count(*) - count(messagesequenceid) AS nulls, count(DISTINCT messagesequenceid) AS distinct_values, CAST(max(length(messagesequenceid)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'servicetype' AS column_name, count(*) AS rows, count(*) - count(servicetype) AS nulls, count(DISTINCT servicetype) AS distinct_values, CAST(max(length(servicetype)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'messagetype' AS column_name, count(*) AS rows, count(*) - count(messagetype) AS nulls, count(DISTINCT messagetype) AS distinct_values, CAST(max(length(messagetype)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'senddatetime' AS column_name, count(*) AS rows, count(*) - count(senddatetime) AS nulls, count(DISTINCT senddatetime) AS distinct_values, CAST(max(length(senddatetime)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'createdatetime' AS column_name, count(*) AS rows, count(*) - count(createdatetime) AS nulls, count(DISTINCT createdatetime) AS distinct_values, CAST(max(length(createdatetime)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'flight_id' AS column_name, count(*) AS rows, count(*) - count(flight_id) AS nulls, count(DISTINCT flight_id) AS distinct_values, CAST(max(length(flight_id)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'mm_leg_id' AS column_name, count(*) AS rows, count(*) - count(mm_leg_id) AS nulls, count(DISTINCT mm_leg_id) AS distinct_values, CAST(max(length(mm_leg_id)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'flight_date' AS column_name, count(*) AS rows, count(*) - count(flight_date) AS nulls, count(DISTINCT flight_date) AS distinct_values, CAST(max(length(flight_date)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'carrier' AS column_name, count(*) AS rows, count(*) - count(carrier) AS nulls, count(DISTINCT carrier) AS distinct_values, CAST(max(length(carrier)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'flight_no' AS column_name, count(*) AS rows, count(*) - count(flight_no) AS nulls, count(DISTINCT flight_no) AS distinct_values, CAST(max(length(flight_no)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'departure_airport' AS column_name, count(*) AS rows, count(*) - count(departure_airport) AS nulls, count(DISTINCT departure_airport) AS distinct_values, CAST(max(length(departure_airport)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'arrival_airport' AS column_name, count(*) AS rows, count(*) - count(arrival_airport) AS nulls, count(DISTINCT arrival_airport) AS distinct_values, CAST(max(length(arrival_airport)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'crew_link_line' AS column_name, count(*) AS rows, count(*) - count(crew_link_line) AS nulls, count(DISTINCT crew_link_line) AS distinct_values, CAST(max(length(crew_link_line)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'ac_type' AS column_name, count(*) AS rows, count(*) - count(ac_type) AS nulls, count(DISTINCT ac_type) AS distinct_values, CAST(max(length(ac_type)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'flight_flag' AS column_name, count(*) AS rows, count(*) - count(flight_flag) AS nulls, count(DISTINCT flight_flag) AS distinct_values, CAST(max(length(flight_flag)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'op_time' AS column_name, count(*) AS rows, count(*) - count(op_time) AS nulls, count(DISTINCT op_time) AS distinct_values, CAST(max(length(op_time)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'weather_standard' AS column_name, count(*) AS rows, count(*) - count(weather_standard) AS nulls, count(DISTINCT weather_standard) AS distinct_values, CAST(max(length(weather_standard)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'fxw_id' AS column_name, count(*) AS rows, count(*) - count(fxw_id) AS nulls, count(DISTINCT fxw_id) AS distinct_values, CAST(max(length(fxw_id)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'org_code' AS column_name, count(*) AS rows, count(*) - count(org_code) AS nulls, count(DISTINCT org_code) AS distinct_values, CAST(max(length(org_code)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'post' AS column_name, count(*) AS rows, count(*) - count(post) AS nulls, count(DISTINCT post) AS distinct_values, CAST(max(length(post)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'prank' AS column_name, count(*) AS rows, count(*) - count(prank) AS nulls, count(DISTINCT prank) AS distinct_values, CAST(max(length(prank)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'staff_code' AS column_name, count(*) AS rows, count(*) - count(staff_code) AS nulls, count(DISTINCT staff_code) AS distinct_values, CAST(max(length(staff_code)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'staff_name' AS column_name, count(*) AS rows, count(*) - count(staff_name) AS nulls, count(DISTINCT staff_name) AS distinct_values, CAST(max(length(staff_name)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'eng_surname' AS column_name, count(*) AS rows, count(*) - count(eng_surname) AS nulls, count(DISTINCT eng_surname) AS distinct_values, CAST(max(length(eng_surname)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'eng_name' AS column_name, count(*) AS rows, count(*) - count(eng_name) AS nulls, count(DISTINCT eng_name) AS distinct_values, CAST(max(length(eng_name)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'license_no' AS column_name, count(*) AS rows, count(*) - count(license_no) AS nulls, count(DISTINCT license_no) AS distinct_values, CAST(max(length(license_no)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'operate' AS column_name, count(*) AS rows, count(*) - count(operate) AS nulls, count(DISTINCT operate) AS distinct_values, CAST(max(length(operate)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'board_card_no' AS column_name, count(*) AS rows, count(*) - count(board_card_no) AS nulls, count(DISTINCT board_card_no) AS distinct_values, CAST(max(length(board_card_no)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'passport_code' AS column_name, count(*) AS rows, count(*) - count(passport_code) AS nulls, count(DISTINCT passport_code) AS distinct_values, CAST(max(length(passport_code)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'visa_code' AS column_name, count(*) AS rows, count(*) - count(visa_code) AS nulls, count(DISTINCT visa_code) AS distinct_values, CAST(max(length(visa_code)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'sex' AS column_name, count(*) AS rows, count(*) - count(sex) AS nulls, count(DISTINCT sex) AS distinct_values, CAST(max(length(sex)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'birthday' AS column_name, count(*) AS rows, count(*) - count(birthday) AS nulls, count(DISTINCT birthday) AS distinct_values, CAST(max(length(birthday)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'nationality' AS column_name, count(*) AS rows, count(*) - count(nationality) AS nulls, count(DISTINCT nationality) AS distinct_values, CAST(max(length(nationality)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'mobile_tel' AS column_name, count(*) AS rows, count(*) - count(mobile_tel) AS nulls, count(DISTINCT mobile_tel) AS distinct_values, CAST(max(length(mobile_tel)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'p_code' AS column_name, count(*) AS rows, count(*) - count(p_code) AS nulls, count(DISTINCT p_code) AS distinct_values, CAST(max(length(p_code)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'id_no' AS column_name, count(*) AS rows, count(*) - count(id_no) AS nulls, count(DISTINCT id_no) AS distinct_values, CAST(max(length(id_no)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'rank_no' AS column_name, count(*) AS rows, count(*) - count(rank_no) AS nulls, count(DISTINCT rank_no) AS distinct_values, CAST(max(length(rank_no)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'rank_name' AS column_name, count(*) AS rows, count(*) - count(rank_name) AS nulls, count(DISTINCT rank_name) AS distinct_values, CAST(max(length(rank_name)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'rec_id' AS column_name, count(*) AS rows, count(*) - count(rec_id) AS nulls, count(DISTINCT rec_id) AS distinct_values, CAST(max(length(rec_id)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'fjs_order' AS column_name, count(*) AS rows, count(*) - count(fjs_order) AS nulls, count(DISTINCT fjs_order) AS distinct_values, CAST(max(length(fjs_order)) AS INTEGER) AS max_length FROM crew_roster
UNION ALL
SELECT 'ts_flag' AS column_name, count(*) AS rows, count(*) - count(ts_flag) AS nulls, count(DISTINCT ts_flag) AS distinct_values, CAST(max(length(ts_flag)) AS INTEGER) AS max_length FROM crew_roster
